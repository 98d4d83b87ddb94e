"""Reference templates for common license texts and license notices."""

from importlib import resources
from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for ``license`` (an SPDX id). A match must include all ``required`` words."""

    license: str
    text: str
    required: str = ""


_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

# SPDX id, name and version.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Maps Creative Commons 4.0 license abbreviations to their full names.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_gnu_templates(spdx_id: str, name: str, version: str) -> list[Template]:
    header = _GNU_HEADER.format(name=name, version=version)
    notice = f"This work is licensed under the {name}, version {version}."
    return [Template(spdx_id, text, f"{name} {version}") for text in (header, notice)]


def _build_cc_templates(code: str, name: str) -> list[Template]:
    notice = f"This work is licensed under a Creative Commons {name} 4.0 International License."
    return [
        Template(f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.", f"CC {code} 4"),
        Template(f"CC-{code}-4.0", notice, f"Commons {name} 4"),
    ]


_NOTICES = (
    Template("MIT", _MIT_GRANT),
    Template("MIT", "Released under the MIT License.", "MIT"),
    Template("MIT", "Licensed under the MIT License.", "MIT"),
    Template("MIT", "Distributed under the MIT License.", "MIT"),
    Template("ISC", _ISC_GRANT),
    Template("BSD-2-Clause", _BSD_TWO_CLAUSES),
    Template("BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}", "endorse"),
    Template("Apache-2.0", _APACHE_HEADER, "Apache"),
    Template(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    Template("MPL-2.0", _MOZILLA_HEADER, "Mozilla"),
    Template("Unlicense", _UNLICENSE),
    *(template for entry in _GNU_LICENSES for template in _build_gnu_templates(*entry)),
    *(
        template
        for entry in _CC_LICENSES.items()
        for template in _build_cc_templates(*entry)
    ),
    Template("CC0-1.0", "This work is marked with CC0 1.0 Universal.", "CC0"),
    Template(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", "all rights reserved"
    ),
)

# Verbatim full texts of the longer licenses, each stored in a file named SPDX-ID.txt.
_FULL_TEXTS = tuple(
    Template(file.name.removesuffix(".txt"), file.read_text("utf-8"))
    for file in sorted(
        resources.files(__package__).joinpath("licenses_in_full").iterdir(), key=str
    )
)

_SPDX_TAGS = tuple(
    Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
    for spdx_id in dict.fromkeys(template.license for template in _NOTICES)
)

TEMPLATES = (*_NOTICES, *_FULL_TEXTS, *_SPDX_TAGS)
