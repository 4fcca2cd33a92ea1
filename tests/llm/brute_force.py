"""Brute-force reference implementations of the corpus queries, over texts keyed by document ID."""

import hashlib
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash
from tokenizers import Tokenizer

from holdfast.llm.tokens import vocabulary_path

Texts = dict[int, str]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def split_normalized_words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(_LOWER))


def split_on_whitespace(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def repeated_passages(texts: Texts, length: int = 100) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(data),
                sum(duplicate_mask),
                len(re.findall(b"\1+", duplicate_mask)),
                sha256(deduplicated),
            )
        )
    return rows


def tokenize_texts(texts: Texts, name: str, end_id: int) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for doc_id, text in texts.items()
    }


def stored_tokens(texts: Texts) -> list[tuple]:
    rows, start = [], 0
    for doc_id, ids in sorted(tokenize_texts(texts, "word_bpe_49k.json", 2).items()):
        rows.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    return rows


def assert_valid_packing(pieces: list, texts: Texts, window: int = 1024) -> float:
    """Assert that every token is packed exactly once, without gaps. Return the padding ratio."""
    expected = tokenize_texts(texts, "byte_bpe_50k.json", 0)
    packed_counts = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == crc32(ids[piece.start : piece.start + piece.length])
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == Counter(
        {doc_id: len(ids) for doc_id, ids in expected.items()}
    )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0 and piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= window
    )
    return (
        1 - sequence_lengths.total() / (window * len(sequence_lengths))
        if sequence_lengths
        else 0.0
    )


def benchmark_contamination(
    texts: Texts, items: list[tuple], window: int = 10
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text or "")
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    rows, ngram_sizes = [], set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = split_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids.update(
                        str(match_id) for match_id in ids if match_id is not None
                    )
        digest = sha256(",".join(sorted(matched_ids)))
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    return rows


def quality_verdicts(texts: Texts) -> list[tuple]:
    rows = []
    for doc_id, text in texts.items():
        words = split_on_whitespace(text)
        lines = [line for line in text.split("\n") if split_on_whitespace(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_word_count = len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        )
        symbol_count, duplicate_line_count = len(re.findall("[#*$%&|<>]", text)), len(
            lines
        ) - len(set(lines))
        failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
        rows.append(
            (
                doc_id,
                len(words),
                len("".join(words)),
                symbol_count,
                duplicate_line_count,
                repeated_word_count,
                failed,
            )
        )
    return rows


def personal_data_spans(texts: Texts) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card_number(match: str) -> bool:
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(match)[::-1])
        )
        return 14 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    pii_detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda m: all(float(octet) <= 255 for octet in m.split(".")),
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    rows = []
    for doc_id, text in texts.items():
        spans = [
            (pii_type, *match.span())
            for pii_type, (pattern, is_valid) in pii_detectors.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        counts = Counter(pii_type for pii_type, _, _ in spans)
        serialized_spans = ",".join(
            "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
        )
        rows.append(
            (
                doc_id,
                *(counts[pii_type] for pii_type in pii_detectors),
                sha256(serialized_spans),
            )
        )
    return rows


def simhash(text: str, size: int = 4) -> int:
    words = split_on_whitespace(text.translate(_LOWER))
    shingle_starts = range(max(len(words) - size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def label_connected_components(
    fingerprints: dict[int, int], distance: int
) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [root] if component_ids.setdefault(root, root) == root else []
        for node in queue:
            for candidate, fingerprint in fingerprints.items():
                if (
                    candidate not in component_ids
                    and ((fingerprints[node] ^ fingerprint) % 2**64).bit_count()
                    <= distance
                ):
                    component_ids[candidate] = root
                    queue.append(candidate)
    return component_ids


def near_duplicates(texts: Texts) -> list[tuple]:
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in label_connected_components(fingerprints, 4).items()
    ]


def document_licenses(texts: Texts) -> list[tuple]:
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    rows = []
    for doc_id, text in texts.items():
        words = split_normalized_words(text)
        matches = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        rows.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted({*matches.values()})),
            )
        )
    return rows
