"""Pure-Python reference for the conversation prefix trie, built by enumerating all prefixes."""

import hashlib
import re
from collections import defaultdict


def build_trie_rows(conversations):
    """Return trie node rows with terminal digests, given {conv_id: [(role, text), ...]}."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, ids_by_prefix):
        children[node[:-1]].add(node)

    leaf_counts, words_saved, rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_nodes = ids_by_prefix[node], children[node]
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        words_saved[node] = (
            sum(words_saved[child] for child in child_nodes)
            + (len(conv_ids) - 1) * n_words
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        counts = len(conv_ids), len(child_nodes), leaf_counts[node], words_saved[node]
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                *counts,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return rows
