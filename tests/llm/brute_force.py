"""Brute-force, row-by-row reference implementations of the corpus operators. Not optimized for performance."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, pairwise

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    """Return all word n-grams. A non-empty text with fewer than ``n`` words produces a single shorter n-gram."""
    return [
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    ]


def base_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def _ends_clause(word: str) -> bool:
    return word.rstrip("\"')]»”’").endswith(tuple(".!?,;:…؟।")) or any(
        mark in word for mark in "。！？，、"
    )


def _is_noisy(word: str) -> bool:
    return any(
        {*pair} <= {*symbols}
        for pair in pairwise(word)
        for symbols in ("#*$%&|<>", "!?")
    )


def _is_separator(word: str) -> bool:
    return not word.strip("|/>»›•·")


def _count_consecutive_repeats(words: list[str]) -> int:
    return sum(word == next_word for word, next_word in pairwise(words))


def text_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    _, n_chars, _, repeated_lines, repeated_words, _ = base_quality_metrics(text)
    predicates = [
        lambda word: any(symbol in word for symbol in "#*$%&|<>"),
        _is_noisy,
        _is_separator,
        _ends_clause,
        lambda word: any(
            {*pair} <= {*string.ascii_uppercase} for pair in pairwise(word)
        ),
        lambda word: any(digit in word for digit in string.digits),
        lambda word: not word.isascii() or any(map(str.isalpha, word)),
    ]
    counts = [
        len(set(words)),
        _count_consecutive_repeats(words),
        repeated_words,
        *(sum(map(predicate, words)) for predicate in predicates),
    ]
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    mean_lengths = n_chars / n_words, len(words) / n_lines
    return (
        len(words),
        *mean_lengths,
        repeated_lines / n_lines,
        *(count / n_words for count in counts),
    )


def clean_document(text: str | None, notice_phrases: tuple[str, ...]) -> tuple:
    """Return the failed line count for each of the three rules, removed character count, cleaned text and keep flag."""
    lines, failures = (text or "").split("\n"), []
    for index, line in enumerate(lines):
        words = split_words(line)
        is_notice = len(words) <= 25 and any(
            phrase in line.lower() for phrase in notice_phrases
        )
        fails_punctuation = not any(map(_ends_clause, words)) or sum(
            map(_is_noisy, words)
        ) > 0.3 * len(words)
        is_navigation = sum(map(_is_separator, words)) > 0.2 * len(words)
        is_boilerplate = (
            line in lines[:index]
            or _count_consecutive_repeats(words) > 0.4 * len(words)
            or is_notice
        )
        failures.append(
            (fails_punctuation, is_navigation, is_boilerplate)
            if words
            else (False,) * 3
        )
    n_removed_chars = sum(
        len("".join(split_words(line)))
        for line, failed in zip(lines, failures)
        if any(failed)
    )
    _, n_chars, *_, base_failed = base_quality_metrics(text)
    cleaned_text = "\n".join(
        line for line, failed in zip(lines, failures) if not any(failed)
    )
    return (
        *map(sum, zip(*failures)),
        n_removed_chars,
        cleaned_text,
        not base_failed and n_removed_chars <= 0.4 * n_chars,
    )


def contamination(
    docs: list[tuple], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each document's id, word count, contaminated word positions and matching benchmark item ids."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(tokenize(text), ngram_size):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    rows = []
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None}))
        )
    return rows


def jaccard_components(sets: list[tuple[int, set]], threshold: str) -> dict[int, int]:
    """Map each id to the minimum id in its connected component of the Jaccard similarity graph."""
    parent = {key: key for key, _ in sets}

    def find_root(key: int) -> int:
        while parent[key] != key:
            key = parent[key]
        return key

    p, q = Fraction(threshold).as_integer_ratio()
    postings = defaultdict(list)
    for index, (key, tokens) in enumerate(sets):
        for other, overlap in Counter(
            other for token in tokens for other in postings[token]
        ).items():
            if q * overlap >= p * (len(tokens) + len(sets[other][1]) - overlap):
                low, high = sorted((find_root(key), find_root(sets[other][0])))
                parent[high] = low
        for token in tokens:
            postings[token].append(index)
    return {key: find_root(key) for key in parent}


def near_duplicates(
    docs: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    sets = [
        (doc_id, set(word_ngrams(split_words(ascii_lower(text)), shingle_size)))
        for doc_id, text in docs
    ]
    components = jaccard_components(
        [pair for pair in sets if pair[0] is not None], threshold
    )
    return [
        (
            doc_id,
            len(shingles),
            components.get(doc_id),
            components.get(doc_id) == doc_id,
        )
        for doc_id, shingles in sets
    ]


def licenses(
    docs: list[tuple], templates: list[tuple], threshold: float
) -> list[tuple]:
    def extract_bigrams(text: str) -> list[tuple]:
        text = text.lower().replace("licenc", "licens")
        words = []
        for match in re.finditer(
            r"(?<=identifier: )[\w.-]*\w|(\d+(?:\.\d+)+)|[a-z0-9]+", text, re.ASCII
        ):
            words.append(match[1].removesuffix(".0") if match[1] else match[0])
        return list(pairwise(words))

    def find_matches(
        bigrams: list[tuple], template: set, required: set
    ) -> Iterator[tuple]:
        starts = (
            i
            for i, pair in enumerate(bigrams)
            if pair in template and (i == 0 or bigrams[i - 1] not in template)
        )
        for start in starts:
            common, gaps, best = set(), [set()], (0,)
            for end, pair in enumerate(bigrams[start:], start + 1):
                if pair not in template:
                    gaps[-1].add(pair)
                    continue
                common.add(pair)
                gaps += [set()] * bool(gaps[-1])
                dice = (
                    2
                    * len(common)
                    / (len(template) + len(common) + sum(map(len, gaps)))
                )
                if required <= common and dice > best[0]:
                    best = dice, start, end
            if best[0] >= threshold:
                yield best

    parsed_templates = [
        (name, set(extract_bigrams(text)), {*chain(*map(extract_bigrams, required))})
        for name, text, required in templates
    ]
    rows = []
    for doc_id, text in docs:
        bigrams = extract_bigrams(text or "")
        candidates = [
            ((-dice, -len(template), name), set(range(start, end)))
            for name, template, required in parsed_templates
            for dice, start, end in (
                []
                if template.isdisjoint(bigrams)
                else find_matches(bigrams, template, required)
            )
        ]
        matches = sorted(
            rank
            for rank, span in candidates
            if not any(
                other < rank and 2 * len(span & other_span) > len(span)
                for other, other_span in candidates
            )
        )
        best_match = (matches[0][-1], -matches[0][0]) if matches else (None, None)
        rows.append((doc_id, *best_match, sorted({rank[-1] for rank in matches})))
    return rows


def mixture_targets(sizes: dict, weights: dict, budget: int, epochs: int) -> dict:
    targets = {source: 0.0 for source in sizes if not weights.get(source)}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = [
            source
            for source in remaining
            if scale * weights[source] > epochs * sizes[source]
        ]
        targets |= {source: float(epochs * sizes[source]) for source in capped}
        if not capped:
            targets |= {source: scale * weights[source] for source in remaining}
    return targets


def buckets(
    rows: list[tuple[str, int]], max_bytes: int, prefix: str = ""
) -> dict[str, str]:
    """Map each hash to its bucket, splitting oversized buckets one bit at a time. Rows are (hash bit string, size)."""
    if (
        sum(size for _, size in rows) <= max_bytes
        or len({bits for bits, _ in rows}) == 1
    ):
        return {bits: prefix for bits, _ in rows}
    left, right = (
        [row for row in rows if row[0].startswith(prefix + bit)] for bit in "01"
    )
    return buckets(left, max_bytes, prefix + "0") | buckets(
        right, max_bytes, prefix + "1"
    )


def passage_removals(docs: list[tuple], ngram_size: int = 50) -> list[tuple]:
    """Return each document's id, word count, removed word positions and remaining words."""
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in docs]
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, words in tokenized_docs:
        for ngram in (
            word_ngrams(words, ngram_size)
            if doc_id is not None and len(words) >= ngram_size
            else []
        ):
            doc_ids_by_ngram[ngram].add(doc_id)
    rows = []
    for doc_id, words in tokenized_docs:
        removed = {
            start + offset
            for start, ngram in enumerate(word_ngrams(words, ngram_size))
            if doc_id is not None
            and min(doc_ids_by_ngram.get(ngram, [doc_id])) < doc_id
            for offset in range(ngram_size)
        }
        rows.append(
            (
                doc_id,
                len(words),
                sorted(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return rows


def group_conversations(turns: list[tuple]) -> dict[int, list[tuple]]:
    """Group (id, turn number, role, text) rows into an ordered list of (role, text) for each conversation."""
    normalized = (
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in turns
    )
    conversations = defaultdict(list)
    for conv_id, _, _, role, text in sorted(
        row for row in normalized if row[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def trie_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Return one row per node of the conversation prefix trie.

    Each row holds the minimum conversation id, depth, parent's minimum conversation id, conversation count, child
    count, leaf count, characters saved, and a hash of the ids of the conversations that end at the node.
    """
    conv_ids_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in conv_ids_by_node if node)
    rows = []
    for node, conv_ids in conv_ids_by_node.items():
        subtree = [other for other in conv_ids_by_node if other[: len(node)] == node]
        n_leaves = sum(not child_counts[other] for other in subtree)
        saved_chars = sum(
            (len(conv_ids_by_node[other]) - 1) * len(other[-1][1])
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent_id = conv_ids_by_node[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                len(conv_ids),
                child_counts[node],
                n_leaves,
                saved_chars,
                digest,
            )
        )
    return rows


def bm25_rankings(
    docs: list[tuple], queries: list[tuple], top_k: int = 10, k1: int = 8, b: int = 75
) -> list[tuple]:
    """Score every document against every query and return the top matches as (item id, rank, document id, score)."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text)
        )

    term_freqs = [
        (doc_id, counts) for doc_id, text in docs if (counts := Counter(tokenize(text)))
    ]
    n_docs = len(term_freqs)
    n_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)

    def score(terms: list[str], counts: Counter) -> int:
        norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * norm))
            for term in terms
            if term in counts
        )

    rows = []
    for item_id, text in set(queries):
        terms = tokenize(text)
        scores = sorted(
            (-score(terms, counts), doc_id is None, doc_id or 0, doc_id)
            for doc_id, counts in term_freqs
        )
        rows += [
            (item_id, rank, hit[-1], -hit[0])
            for rank, hit in enumerate(scores[:top_k], 1)
            if hit[0]
        ]
    return rows
