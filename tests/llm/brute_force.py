"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import product

import numpy as np
from xxhash import xxh64_intdigest


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def simhash(text: str | None, width: int = 4) -> int:
    tokens = words(lower_ascii(text))
    shingles = (
        [tokens[i : i + width] for i in range(max(len(tokens) - width + 1, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, comparing all pairs of unsigned fingerprints."""
    ids = sorted(fingerprints)
    values = np.array([fingerprints[doc_id] for doc_id in ids], np.uint64)
    labels = {}
    for start, doc_id in enumerate(ids):
        stack = [start]
        while stack:
            if ids[index := stack.pop()] not in labels:
                labels[ids[index]] = doc_id
                stack += np.flatnonzero(
                    np.bitwise_count(values ^ values[index]) <= max_distance
                ).tolist()
    return labels


def contamination(texts: dict, items: list[tuple], width: int = 13) -> dict:
    """Return each text's word count, matched word count and sorted ids of matching benchmark items."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    windows = defaultdict(set)
    for item_id, text in items:
        if item_tokens := tokenize(text):
            for start in range(max(len(item_tokens) - width + 1, 1)):
                windows[item_tokens[start : start + width]].add(item_id)
    results = {}
    lengths = {len(window) for window in windows}
    for key, text in texts.items():
        doc_tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(doc_tokens) - length + 1):
                if item_ids := windows.get(doc_tokens[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results[key] = (
            len(doc_tokens),
            len(matched_positions),
            sorted(matched_ids - {None}),
        )
    return results


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def allocate_budget(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        remaining = Fraction(budget) * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = (
            sum(weights[source] for source in sizes if source not in capped) or 1
        )
        shares = {
            source: remaining * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        over_cap = {
            source: cap
            for source in shares
            if shares[source] > (cap := Fraction(max_repeats) * sizes[source])
        }
        if not over_cap:
            return {
                source: float(target) for source, target in (capped | shares).items()
            }
        capped |= over_cap


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def merkle_leaf(values: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof: the left and right sibling digests at every level."""
    indices, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for index, proof in zip(indices, proofs):
            start = index - index % fanout
            proof.append(
                (
                    "".join(nodes[start:index]),
                    "".join(nodes[index + 1 : start + fanout]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        indices = [index // fanout for index in indices]
    return nodes[0], proofs


def merkle_manifest(rows: list[tuple], fanout: int) -> tuple[str, list[tuple]]:
    """Return the root and each leaf's id, digest, subroot and proof. Rows must start with their id and source."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    leaves = [
        sorted((r[0] is not None, r[0], merkle_leaf(r)) for r in rows if r[1] == source)
        for source in sources
    ]
    trees = [
        merkle_tree([leaf for *_, leaf in source_leaves], fanout)
        for source_leaves in leaves
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in trees], fanout)
    return root, [
        (doc_id, leaf, subroot, leaf_proof + subroot_proof)
        for source_leaves, (subroot, proofs), subroot_proof in zip(
            leaves, trees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(source_leaves, proofs)
    ]


def repair_conversation(
    turns: list[tuple],
    rerole_cost: int = 3,
    delete_cost: int = 4,
    insert_cost: int = 3,
    truncated_cost: int = 3,
) -> tuple[tuple, list]:
    """Return the report and repaired (role, text) pairs for (turn, role, text) rows, tracking full edit sequences."""
    turns = sorted(turns, key=lambda turn: (turn[0] is not None, *turn))
    defects, seen = [], set()
    for _, role, text in turns:
        last_char = "".join(words(text))[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        defects.append(next(filter(checks.get, checks), None))
        seen.add((role, text))

    def encode_roles(messages: list[tuple]) -> str:
        return "".join(role[:1] or "?" for role, _ in messages)

    def extend_repairs(repairs: list[tuple], options: list[tuple]) -> list[tuple]:
        paths = sorted(
            tuple(old + new for old, new in zip(path, option))
            for path in repairs
            for option in options
        )
        valid = [
            path for path in paths if re.fullmatch("s?(ua)*u?", encode_roles(path[2]))
        ]
        return list(
            {
                (encode_roles(path[2])[-1:], path[1].endswith("I")): path
                for path in reversed(valid)
            }.values()
        )

    speakers = ("user", "assistant")
    insertions = [
        (insert_cost * count, "I" * count, [(role, "") for role in roles])
        for count in range(4)
        for roles in product(speakers, repeat=count)
    ]
    repairs = [(0, "", [])]
    for (_, role, text), defect in zip(turns, defects):
        options, penalty = [(delete_cost, "D", [])], truncated_cost * (
            defect == "truncated"
        )
        if defect in (None, "truncated"):
            options += [(penalty, "K", [(role, text)])] + [
                (rerole_cost + penalty, "R", [(new, text)]) for new in speakers
            ]
        repairs = extend_repairs(extend_repairs(repairs, insertions), options)
    complete = [
        path
        for path in extend_repairs(repairs, insertions)
        if re.fullmatch("(s?(ua)+)?", encode_roles(path[2]))
    ]
    cost, audit, messages = min(complete)
    turn_numbers = {turn for turn, *_ in turns} - {None}
    roles = encode_roles([turn[1:] for turn in turns])
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        first + second not in ("su", "ua", "au")
        for first, second in zip(roles, roles[1:])
    )
    return (
        gaps,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
    ), messages


def spark_hash(*values: str | bytes, seed: int = 42) -> int:
    """Compute Spark's xxhash64 as an unsigned integer. Each value's hash seeds the next."""
    for value in values:
        seed = xxh64_intdigest(
            value.encode() if isinstance(value, str) else value, seed
        )
    return seed


def weighted_simhash(text: str | None, width: int = 5) -> int:
    tokens = words((text or "").lower())
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    counts = Counter(spark_hash(*tokens[start : start + width]) for start in starts)
    hashes = np.array(list(counts), np.uint64)
    weights = np.array([n.bit_length() for n in counts.values()], int)
    return sum(
        1 << bit
        for bit in range(64)
        if np.where(hashes & np.uint64(1 << bit), weights, -weights).sum() > 0
    )


def without_recurring_lines(texts: dict[int, str | None]) -> dict[int, str | None]:
    """Compare all pairs of lines in every leaf, and keep each template in its first document only."""

    def to_template(line: str) -> tuple[str, ...]:
        masked = tuple(
            "<*>" if re.search("[0-9@]|://", token) else token for token in words(line)
        )
        return masked if set(masked) - {"<*>"} else tuple(words(line))

    lines = {
        doc_id: [(line, to_template(line)) for line in (text or "").split("\n")]
        for doc_id, text in texts.items()
    }
    leaves, owner_ids = defaultdict(dict), {}
    for doc_id in sorted(texts):
        for _, tokens in lines[doc_id]:
            leaves[len(tokens), tokens[:2]].setdefault(tokens, doc_id)
    for (length, _), first_doc_ids in leaves.items():
        templates = list(first_doc_ids)
        hashes = np.array([list(map(hash, tokens)) for tokens in first_doc_ids])
        for start, doc_id in enumerate(first_doc_ids.values()):
            stack = [start]
            while stack:
                if templates[index := stack.pop()] not in owner_ids:
                    owner_ids[templates[index]], match_counts = doc_id, (
                        hashes == hashes[index]
                    ).sum(axis=1)
                    stack += np.flatnonzero(10 * match_counts >= 7 * length).tolist()
    return {
        doc_id: text
        and "\n".join(
            line
            for line, tokens in lines[doc_id]
            if not tokens or owner_ids[tokens] == doc_id
        )
        for doc_id, text in texts.items()
    }
