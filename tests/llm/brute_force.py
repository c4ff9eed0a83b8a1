"""Pure Python reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def compute_text_signals(text: str | None) -> dict:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def shingles(text: str | None, width: int) -> set:
    words = WORD_PATTERN.findall(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_groups(rows: list[tuple], width: int) -> dict:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = []
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        min_size, max_size = sorted((len(shingles_a), len(shingles_b)))
        if min_size and 100 * min_size >= 80 * max_size:
            overlap = len(shingles_a & shingles_b)
            if 100 * overlap >= 80 * (min_size + max_size - overlap):
                edges.append((a, b))
    return {
        doc_id: dict(
            doc_id=doc_id,
            n_shingles=len(shingle_sets[doc_id]),
            component_id=component_id,
            kept=component_id == doc_id,
        )
        for doc_id, component_id in components(shingle_sets, edges).items()
    }


def repeated_spans(rows: list[tuple], window_size: int) -> dict:
    """Return the removed duplicate spans and the remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def find_license_mentions(text: str | None) -> dict:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    mentions = [
        (start, label)
        for phrase, label in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return {
        "n_words": len(words),
        "n_base": len(mentions),
        "first_word": min((start for start, _ in mentions), default=None),
        "last_word": max((start for start, _ in mentions), default=None),
        "base_labels": ",".join(sorted({label for _, label in mentions})),
    }


def match_url_rule(url: str | None, rules: list[tuple]) -> tuple:
    """Return a URL's host and path, plus the longest matching rule and its verdict, if any."""
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def conversations(rows: list[tuple]) -> dict:
    """Return the (role, text) pairs of each conversation in turn order."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def conversation_digest(turns: list[tuple]) -> dict:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return {
        "n_turns": len(turns),
        "turns_sha256": sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
        "loss_chars": len(loss_text),
        "loss_sha256": sha256(loss_text),
    }


def _is_valid_pii(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_pii_spans(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each PII match, sorted by start and then by pattern order."""
    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid_pii(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_protected_entities(text: str) -> list[tuple]:
    """Return ``find_pii_spans`` matches plus digit runs with an embedded card or phone number."""
    spans = find_pii_spans(text)
    for match in re.finditer(PII_PATTERNS["card"], text):
        candidates = re.findall(r"\b(?:\d{12,19}|\d{4}(?:[ -]\d{4}){3})\b", match[0])
        if not _is_valid_pii("card", match[0]) and any(
            _is_valid_pii("card", candidate) for candidate in candidates
        ):
            spans.append(("card_run", *match.span()))
    for match in re.finditer(PII_PATTERNS["phone"], text):
        if sum(map(str.isdigit, match[0])) > 15:
            spans.append(("phone_run", *match.span()))
    return sorted(spans, key=lambda span: span[1])


def find_disclosing_terms(
    rows: list[tuple], max_disclosure: float, context_bytes: int
) -> dict:
    """Return, for each document, the spans of terms that disclose one of its protected entities.

    A term that co-occurs with the entity in only one distinct text must be in its context window.
    """
    term_pattern = re.compile(r"[^\W_]+")
    texts = dict(rows)
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    context_terms = defaultdict(set)
    for doc_id, text in rows:
        for word in term_pattern.findall(text.lower()):
            docs_by_term[word].add(doc_id)
        for kind, start, end in find_protected_entities(text):
            entity = kind, text[start:end].lower()
            docs_by_entity[entity].add(doc_id)
            start_byte, end_byte = (
                len(text[:offset].encode()) for offset in (start, end)
            )
            for token in re.finditer(rb"\S+", text.encode()):
                if (
                    start_byte - context_bytes < token.start()
                    and token.end() < end_byte + context_bytes
                ):
                    context_terms[entity].update(
                        term_pattern.findall(token[0].decode().lower())
                    )

    disclosing_terms = defaultdict(set)
    for entity, doc_ids in docs_by_entity.items():
        prior = len(doc_ids) / len(rows)
        distinct_texts = {texts[doc_id] for doc_id in doc_ids}
        cooccurrences = Counter(
            word
            for text in distinct_texts
            for word in set(term_pattern.findall(text.lower()))
        )
        for word in context_terms[entity] | {
            word for word, count in cooccurrences.items() if count > 1
        }:
            posterior = len(doc_ids & docs_by_term[word]) / len(docs_by_term[word])
            if math.log(posterior / prior) > max_disclosure * -math.log(prior):
                for doc_id in doc_ids:
                    disclosing_terms[doc_id].add(word)
    return {
        doc_id: [
            ("term", *match.span())
            for match in term_pattern.finditer(text)
            if match[0].lower() in disclosing_terms[doc_id]
            and not any(
                start <= match.start() < end
                for _, start, end in find_protected_entities(text)
            )
        ]
        for doc_id, text in rows
    }


def n_best_segmentation_costs(
    data: bytes, piece_costs: dict[bytes, int], byte_cost: int, n_best: int
) -> list[int]:
    """Return the ``n_best`` lowest costs of segmenting UTF-8 ``data`` into pieces."""
    characters = [character.encode() for character in data.decode()]
    best_costs = [[0]]
    for end, character in enumerate(characters, 1):
        candidates = (
            []
            if character in piece_costs
            else [c + byte_cost * len(character) for c in best_costs[-1]]
        )
        for start in range(max(end - 16, 0), end):
            if (piece := b"".join(characters[start:end])) in piece_costs:
                candidates += [cost + piece_costs[piece] for cost in best_costs[start]]
        best_costs.append(sorted(candidates)[:n_best])
    return best_costs[-1]
