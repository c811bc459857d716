import html
import re
import string
from contextlib import suppress
from urllib.parse import unquote

from tests.support import group_by_key


def occurrences(text: str | None, keywords) -> list[tuple[str, int]]:
    matches = []
    for keyword in set(keywords) - {""}:
        start = -1
        while (start := (text or "").find(keyword, start + 1)) >= 0:
            matches.append((keyword, start))
    return matches


def _read_keywords(tables) -> set[str]:
    return {line.line_text for line in tables.lines("keyword")}


def keyword_search(tables):
    keywords = _read_keywords(tables)
    return [
        (document.doc_id, *match)
        for document in tables.documents
        for match in occurrences(document.text, keywords)
    ]


def reading(body: bytes, is_html: bool) -> tuple[str, str]:
    bom_codecs = {
        b"\xef\xbb\xbf": "utf-8-sig",
        b"\xfe\xff": "utf-16-be",
        b"\xff\xfe": "utf-16-le",
    }
    candidates = [
        ("bom", codec) for bom, codec in bom_codecs.items() if body.startswith(bom)
    ]
    if is_html and (
        charset_match := re.search(rb"""(?i)<meta[^>]*?charset=["']?([\w-]+)""", body)
    ):
        candidates.append(("meta", charset_match[1].decode()))
    for method, codec in [*candidates, ("utf-8", "utf-8"), ("gb18030", "gb18030")]:
        with suppress(LookupError, UnicodeError):
            return method, body.decode(codec)
    return "none", body.decode("latin-1")


def body_decode(tables):
    for fetch in tables.peer_fetches:
        method, text = (
            (None, None) if fetch.body is None else reading(fetch.body, fetch.is_html)
        )
        if text and fetch.is_html:
            text = unquote(html.unescape(text))
        yield fetch.fetch_id, method, *(
            (fetch.body.hex(), text) if method == "none" else (text, None)
        )


def body_keyword_counts(tables):
    keywords = _read_keywords(tables)
    matches = (
        (keyword, fetch)
        for fetch in tables.peer_fetches
        for keyword, _ in occurrences(
            reading(fetch.body or b"", is_html=False)[1], keywords
        )
    )
    for key, daily_matches in group_by_key(
        matches, lambda match: (match[0], match[1].fetched_at.date())
    ).items():
        peer_by_fetch = {fetch.fetch_id: fetch.peer_ip for _, fetch in daily_matches}
        yield *key, len(daily_matches), len(peer_by_fetch), len(
            set(peer_by_fetch.values()) - {None}
        )


def _span(first: int, last: int) -> str:
    return "".join(map(chr, range(first, last + 1)))


def _make_latin_language(codecs: str, lowercase_letters: str) -> tuple:
    return (
        codecs,
        lowercase_letters + lowercase_letters.upper(),
        string.ascii_letters,
        0.6,
    )


# Each entry is (language-specific encodings, non-ASCII letters, common letters, minimum ratio of common letters).
_LANGUAGES = [
    *(
        _make_latin_language("cp1252", letters)
        for letters in ("àâçèéêëîïôùûœ", "äöüß", "áéíñóúü")
    ),
    *(
        _make_latin_language("cp1250 iso-8859-2", letters)
        for letters in ("ąćęłńóśźż", "áčďéěíňóřšťúůýž")
    ),
    ("cp1251 koi8-r cp866 iso-8859-5", _span(0x410, 0x44F) + "Ёё", "аеилнорст", 0.35),
    ("cp1253 iso-8859-7", _span(0x386, 0x3CE), "αάεέηήιίνοόρσςτ", 0.4),
    (
        "shift_jis euc-jp",
        _span(0x3041, 0x30FC) + _span(0x4E00, 0x9FFF),
        _span(0x3041, 0x3093),
        0.25,
    ),
    (
        "euc-kr",
        _span(0xAC00, 0xD7A3),
        "가고기는다도로를리마서에은을의이인있자지한",
        0.12,
    ),
    (
        "gb18030 big5",
        _span(0x4E00, 0x9FFF),
        "的一是不了在有人我他这這个個们們来來上到和大地",
        0.05,
    ),
]
_ALPHABETS = [
    frozenset(letters + string.ascii_letters) for _, letters, _, _ in _LANGUAGES
]
_NEUTRAL_CHARS = frozenset(_span(0x20, 0x7E) + "\t\r\n°²€£“”、。，")


def plausible_decodings(body: bytes) -> set[str]:
    """Return the decodings of ``body`` that match a known language.

    A match contains only that language's letters and neutral characters, and meets the language's
    minimum ratio of common letters.
    """
    decodings = set()
    for (codecs, _, common_letters, min_ratio), alphabet in zip(_LANGUAGES, _ALPHABETS):
        for codec in [*codecs.split(), "utf-8", "utf-16-le", "utf-16-be"]:
            text = body.decode(codec, "replace")
            letters = (
                []
                if set(text) - alphabet - _NEUTRAL_CHARS
                else [letter for letter in text if letter in alphabet]
            )
            if letters and sum(
                letter in common_letters for letter in letters
            ) >= min_ratio * len(letters):
                decodings.add(text)
    return decodings


def expected_search_results(rows: list[tuple], searches: list, width: int):
    """Yield the expected result rows for each distinct non-null query in ``searches``.

    Each item in ``rows`` is a pair of (searchable values, output values), with ``width`` output values.
    """

    def tokenize(*values) -> set[str]:
        text = " ".join(str(value) for value in values if value is not None).lower()
        return set(
            "".join(
                char if char.isalpha() or char.isdecimal() else " " for char in text
            ).split()
        )

    indexed_rows = [(tokenize(*searchable), output) for searchable, output in rows]
    for query in set(searches) - {None}:
        query_tokens = tokenize(query)
        matches = [
            output
            for row_tokens, output in indexed_rows
            if query_tokens and query_tokens <= row_tokens
        ]
        yield from (
            (query, *output, len(matches)) for output in matches or [[None] * width]
        )
