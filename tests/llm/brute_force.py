"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections.abc import Mapping
from itertools import combinations, groupby

from tokenizers import Tokenizer

from ledgersieve.llm.tokenizing import resolve_tokenizer_path

Texts = Mapping[int, str | None]

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def remove_repeated_bytes(texts: Texts, length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        deduplicated = bytes(
            byte for byte, masked in zip(data, removal_mask, strict=True) if not masked
        )
        rows.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                sum(masked for masked, _ in groupby(removal_mask)),
                deduplicated,
            )
        )
    return rows


def remove_repeated_words(texts: Texts, length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id] or "")
        ngrams = [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(length)
        }
        seen.update(ngrams)
        deduplicated = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        rows.append((doc_id, len(words), len(removed), deduplicated))
    return rows


def jaccard_classes(
    texts: Texts, threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        if words := WORD.findall((text or "").lower()):
            shingles[doc_id] = {
                tuple(words[i : i + shingle_size])
                for i in range(max(1, len(words) - shingle_size + 1))
            }
    labels, degrees = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(texts, 0)
    for left_id, right_id in combinations(shingles, 2):
        intersection_size = len(shingles[left_id] & shingles[right_id])
        if (
            intersection_size
            / (len(shingles[left_id]) + len(shingles[right_id]) - intersection_size)
            >= threshold
        ):
            degrees[left_id] += 1
            degrees[right_id] += 1
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            if min_label != max_label:
                labels = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in labels.items()
                }
    return [
        (doc_id, labels[doc_id], degrees[doc_id], labels[doc_id] < doc_id)
        for doc_id in texts
    ]


def tokenize_texts(
    texts: Texts, tokenizer_file: str, eos_token_id: int = 2
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return {
        doc_id: [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            eos_token_id,
        ]
        for doc_id in sorted(texts)
    }
