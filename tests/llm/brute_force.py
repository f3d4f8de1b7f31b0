"""Brute-force reference implementations of the operators, and synthetic text generators."""

import random
import re
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, Row

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate `num_words` random words, split into sentences and lines."""
    parts = []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        parts.append(word.capitalize() if i % 12 == 0 else word)
        parts.append(".\n" if i % 36 == 35 else ". " if i % 12 == 11 else " ")
    return "".join(parts[:-1])


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with up to `num_edits` words replaced by random tokens."""
    parts = text.split(" ")
    for _ in range(num_edits):
        parts[rng.randrange(len(parts))] = f"x{rng.getrandbits(40):x}"
    return " ".join(parts)


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect the rows into a dict indexed by `key`, asserting that it is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_stats(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def find_near_duplicates(
    texts: Mapping[int, str | None], threshold: Fraction, shingle_size: int
) -> dict[int, tuple[int, int, int]]:
    """Return each text's shingle count, component id and link count, using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = [word.encode().lower() for word in words(text)]
        shingles[doc_id] = (
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, 1))
            }
            if tokens
            else set()
        )
    components = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = Counter()
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        if (
            set_a
            and set_b
            and (overlap := len(set_a & set_b))
            and overlap >= threshold * (len(set_a) + len(set_b) - overlap)
        ):
            link_counts.update((a, b))
            if components[a] is not components[b]:
                components.update(
                    dict.fromkeys(merged := components[a] | components[b], merged)
                )
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    }


def deduplicate_passages(
    texts: Mapping[int, str | None], window_size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Remove every previously seen byte window and return each text's removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        remaining = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], remaining
    return result


def find_high_confidence_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value: str) -> bool:
        luhn_digits = [
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_generic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    detectors = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
