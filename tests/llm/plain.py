"""Pure Python reference implementations of the Spark manifest, contamination search and conversation repair."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc: dict) -> str:
    values = (doc.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def _build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and an inclusion proof for each node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
    root, parent_proofs = _build_merkle_tree(
        [sha256_hex(*group) for group in groups], arity
    )
    steps = (
        (group, slot, proof)
        for group, proof in zip(groups, parent_proofs)
        for slot in range(len(group))
    )
    return root, [
        [{"slot": slot, "siblings": group[:slot] + group[slot + 1 :]}, *proof]
        for group, slot, proof in steps
    ]


def manifest(docs: Sequence[dict], arity: int = 2) -> list[dict]:
    """Return the ID, leaf hash, per-language subroot, Merkle root and inclusion proof for each document."""
    docs_by_lang = defaultdict(list)
    for doc in sorted(
        docs, key=lambda doc: (doc["doc_id"] is not None, doc["doc_id"] or 0, leaf(doc))
    ):
        docs_by_lang[
            b"" if doc["lang"] is None else b"+" + doc["lang"].encode()
        ].append(doc)
    groups = [docs_by_lang[lang_key] for lang_key in sorted(docs_by_lang)]
    subtrees = [
        _build_merkle_tree([leaf(doc) for doc in group], arity) for group in groups
    ]
    root, subroot_proofs = _build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        {
            "doc_id": doc["doc_id"],
            "leaf": leaf(doc),
            "subroot": subroot,
            "root": root,
            "proof": proof + subroot_proof,
        }
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for doc, proof in zip(group, proofs)
    ]


def compute_root_from_proof(digest: str, proof: Sequence[dict]) -> str:
    for step in proof:
        digest = sha256_hex(
            *step["siblings"][: step["slot"]], digest, *step["siblings"][step["slot"] :]
        )
    return digest


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def occurrences(
    phrase: Sequence[str], text: Sequence[str], slack: int
) -> list[tuple[int, int]]:
    """Return the minimal spans that contain ``phrase`` as a subsequence with at most ``slack`` extra words."""

    def contains_phrase(start: int, stop: int) -> bool:
        remaining = iter(text[start:stop])
        return all(word in remaining for word in phrase)

    spans = (
        (start, start + len(phrase) + extra)
        for start in range(len(text))
        for extra in range(slack + 1)
    )
    return [
        (i, j)
        for i, j in spans
        if contains_phrase(i, j)
        and not contains_phrase(i + 1, j)
        and not contains_phrase(i, j - 1)
    ]


def find_contamination(
    texts: Sequence[str | None], benchmark_items: Sequence[tuple], width: int
) -> list[tuple[int, set, set]]:
    """Return the word count, contaminated word positions and matched benchmark item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        item_words = words(text)
        for start in range(max(len(item_words) - width + 1, bool(item_words))):
            ngram_index[tuple(item_words[start : start + width])].add(item_id)
    results = []
    for text in map(words, texts):
        spans = (
            range(pos, pos + size)
            for size in set(map(len, ngram_index))
            for pos in range(len(text) - size + 1)
        )
        matches = [
            (span, ngram_index[ngram])
            for span in spans
            if (ngram := tuple(text[span.start : span.stop])) in ngram_index
        ]
        results.append(
            (
                len(text),
                {pos for span, _ in matches for pos in span},
                {i for _, ids in matches for i in ids},
            )
        )
    return results


def repair_conversation(rows: Sequence[tuple]) -> tuple[dict, list[tuple[str, str]]]:
    """Return the repair report and repaired turns for one conversation's (turn, role, text) rows.

    Tries every edit at each turn, keeping only the best candidate for each role sequence produced so far.
    """
    rows = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in rows
    ]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    defects, messages = [], [row[1:] for row in rows]
    for i, (_, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        flags = {
            "blank": not last_char,
            "duplicate": messages.index(messages[i]) < i,
            "truncated": last_char not in ".!?",
        }
        defects.append(next((name for name in flags if flags[name]), None))

    def prune(candidates: list[tuple]) -> list[tuple]:
        best_by_roles = {}
        for cost, audit, turns in sorted(candidates, reverse=True):
            role_sequence = "".join(role[:1] or "?" for role, _ in turns)
            if re.fullmatch("s?(ua)*u?", role_sequence):
                best_by_roles[role_sequence] = (cost, audit, turns)
        return list(best_by_roles.values())

    def with_insertions(candidates: list[tuple]) -> list[tuple]:
        insertions = [
            [],
            ["user"],
            ["assistant"],
            ["user", "assistant"],
            ["assistant", "user"],
        ]
        return [
            (c + 2 * len(roles), a + "I" * len(roles), t + [(r, "") for r in roles])
            for c, a, t in candidates
            for roles in insertions
        ]

    candidates = [(0, "", [])]
    for (role, text), defect in zip(messages, defects):
        edits, is_truncated = [(3, "D", [])], defect == "truncated"
        if defect in (None, "truncated"):
            edits += [
                (is_truncated, "K", [(role, text)]),
                *(
                    (2 + is_truncated, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ),
            ]
        candidates = prune(
            [
                (c + edit_cost, a + op, t + new_turns)
                for c, a, t in with_insertions(candidates)
                for edit_cost, op, new_turns in edits
            ]
        )
    cost, audit, turns = min(
        candidate
        for candidate in with_insertions(candidates)
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in candidate[2]))
    )
    turn_numbers = {row[0] for row in rows} - {None}
    report = {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: defects.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            prev_role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (prev_role, _), (next_role, _) in pairwise(messages)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256_hex(
            "\n".join(f"{role}:{text}" for role, text in turns)
        ),
    }
    return report, turns
