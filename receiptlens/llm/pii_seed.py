"""Synthetic sentences containing PII and hard negatives, used to train the default model.

Labels come from how each sentence was generated, not from a rule over the model's features. The
same digits can be a phone number in one sentence and an order number in another, and a valid card
number is still PII after a negative cue. All values are randomly generated, not real personal data.
"""

import json
import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


class ValueFormat(NamedTuple):
    """Format templates for one kind of value, and the context ``cues`` that may precede it.

    In ``shapes``, ``#`` is any digit, ``N`` a digit from 1 to 5, ``~`` a hex digit and ``*`` a
    word. ``L`` is a Luhn check digit and ``??`` are IBAN check digits. ``is_plain`` marks values
    that can only be distinguished from other numbers by their context.
    """

    shapes: tuple[str, ...]
    cues: tuple[str, ...]
    is_plain: bool = False


_PHONE_CUES = ("call", "phone:", "tel.", "fax", "call us at", "mobile")
_PII_FORMATS = (
    ValueFormat(
        ("*@*.example", "*.*##@*.*.org", "* [at] * [dot] example", "*(at)*.org"),
        ("email",),
    ),
    ValueFormat(
        ("1N#.##.#.1##", "2001:db8::~", "2001:db8:~~~~:~~:~~~:~~~~:~:~~~~"),
        ("host", "IP"),
    ),
    ValueFormat(
        ("4### #### #### ###L", "5##############L", "4###.####.####.###L"),
        ("card", "Visa"),
    ),
    ValueFormat(
        ("DE?? #### #### #### #### ##", "GB??WEST##############"), ("IBAN", "account")
    ),
    ValueFormat(
        ("+N# ### #### ####", "+1 (N##) ###-####", "(N##) ### ####"), _PHONE_CUES
    ),
    ValueFormat(
        ("N##-###-####", "N##.###.####", "0### ### ####"), _PHONE_CUES, is_plain=True
    ),
    ValueFormat(("N##-N#-N###",), ("SSN", "ssn:", "my SSN is"), is_plain=True),
)

# Non-PII values that resemble PII, and keywords that typically precede non-PII numbers.
_HARD_NEGATIVES = (
    "1#:N#",
    "1#:N#:N#",
    "20N#-0N-1#",
    "####",
    "##-###",
    "9##.#.##.7##",
    "+N# ###",
    "000-##-####",
    "4### #### #### ###!",
    "XX00 #### #### ####",
    "~~:~~:~~",
)
_NEGATIVE_CUES = (
    "order",
    "invoice no",
    "serial",
    "SKU",
    "ref.",
    "part",
    "build",
    "version",
    "ISBN",
)


def generate_synthetic_sentences(count: int, seed: int) -> Iterator[dict]:
    """Yield rows of ``doc_id``, ``text``, a value's ``start`` and ``end``, and ``is_personal``."""
    rng = random.Random(seed)
    for doc_id in range(count):
        value_format, before, after = (
            rng.choice(_PII_FORMATS),
            "* * ",
            rng.choice([" *", ". *", ",", ""]),
        )
        template, cue = rng.choice(value_format.shapes), rng.choice(value_format.cues)
        prefix, template, suffix, is_personal = rng.choice(
            [
                (f"{cue} ", template, "", True),
                (f"{cue} ", template, "", True),
                ("", template, "", not value_format.is_plain),
                ("", template, "", not value_format.is_plain),
                (
                    f"{rng.choice(_NEGATIVE_CUES)} ",
                    template,
                    "",
                    not value_format.is_plain,
                ),
                (rng.choice(["", f"{cue} "]), rng.choice(_HARD_NEGATIVES), "", False),
                ("", rng.choice(_HARD_NEGATIVES), "", False),
                ("##/", template, "/##", "*" in template),
            ]
        )
        before, value, after = (
            _fill_template(part, rng)
            for part in (before + prefix, template, suffix + after)
        )
        span = {
            "start": len(before),
            "end": len(before) + len(value),
            "is_personal": is_personal,
        }
        yield {
            "doc_id": doc_id,
            "text": before + _with_check_digits(value) + after,
            **span,
        }


def build_synthetic_table(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Return :func:`generate_synthetic_sentences` as a DataFrame evaluated entirely in the JVM."""
    schema = (
        "doc_id: bigint, text: string, start: bigint, end: bigint, is_personal: boolean"
    )
    rows_json = lit(json.dumps(list(generate_synthetic_sentences(count, seed))))
    return spark.range(1).select(
        inline(from_json(rows_json, f"array<struct<{schema}>>"))
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        if match[0] == "*":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        return rng.choice(
            {"#": string.digits, "N": "12345", "~": "0123456789abcdef"}[match[0]]
        )

    return re.sub("[*#~]|N(?=#)", replace_placeholder, template)


def _with_check_digits(value: str) -> str:
    """Replace ``L`` and ``??`` with valid check digits, and ``!`` with an invalid one."""
    if "??" in value:
        rotated = f"{value[4:]}{value[:2]}00".replace(" ", "")
        number = int("".join(str(int(char, 36)) for char in rotated))
        return value.replace("??", f"{98 - number % 97:02}")
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    checksum = sum(
        sum(divmod(digit * (2 - index % 2), 10)) for index, digit in enumerate(digits)
    )
    return value.replace("L", str(-checksum % 10)).replace(
        "!", str((1 - checksum) % 10)
    )
