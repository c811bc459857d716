"""Extract text from SVG images, using a JVM fast path for provably well-formed images and a Python fallback.

Spark's ``xpath`` fails the whole job on a single malformed image, so its input would have to be validated first.
The validation here is a regex for simple SVGs, and images that match it no longer need an XML parser.
"""

from functools import reduce
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.arrow import map_rows_with_udf
from tallymill.functions.columns import let, with_computed

# Predefined XML entities. The ampersand comes last to avoid double unescaping.
_XML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
_ATTRIBUTE_PATTERN = rf"""xmlns="http://www\.w3\.org/2000/svg"|(?!xmlns){_NAME_PATTERN}=(?:"[^<>&"]*+"|'[^<>&']*+')"""
_ATTRIBUTES_PATTERN = rf"(?:\s++(?:{_ATTRIBUTE_PATTERN}))*+\s*+"
_CHAR_DATA_PATTERN = "|".join(["[^<&]++", *_XML_ENTITIES])

# Matches characters that XML forbids or normalizes, a CDATA terminator, or a duplicate attribute.
_NEEDS_PARSER_PATTERN = (
    rf"[\x00-\x08\x0B-\x1F\uFFFE\uFFFF]|\]\]>|\s({_NAME_PATTERN})=[^<>]*?\s\1="
)

# These limits bound the cost of regex matching.
_FAST_PATH_MAX_DEPTH = 6
_FAST_PATH_MAX_BYTES = 2**14


def with_svg_texts(df: DataFrame, name: str, image: Column) -> DataFrame:
    """Add the contents of all ``text`` elements in the binary ``image``, in document order; null for invalid XML."""
    df = with_computed(
        with_computed(df, "_image", image),
        name,
        extract_simple_svg_texts(F.col("_image")),
    )
    fallback_result = map_rows_with_udf(
        _parsed_texts, "array<string>", F.when(F.isnull(name), F.col("_image"))
    )
    return df.withColumn(name, F.coalesce(name, fallback_result)).drop("_image")


def extract_simple_svg_texts(image: Column) -> Column:
    """Extract text from an SVG that has only unprefixed elements, none nested in ``text``; null for other images."""

    def unescape_entities(text: Column) -> Column:
        return reduce(
            lambda acc, entity: F.replace(acc, *map(F.lit, entity)),
            _XML_ENTITIES.items(),
            text,
        )

    def extract_texts(markup: Column) -> Column:
        is_simple = markup.rlike(
            rf"\A\s*+(?:{_element_pattern(_FAST_PATH_MAX_DEPTH)})\s*+\z"
        ) & ~markup.rlike(_NEEDS_PARSER_PATTERN)
        contents = F.regexp_extract_all(markup, F.lit(r"<text(?:\s[^>]*+)?>([^<]*+)"))
        return F.when(is_simple, F.transform(contents, unescape_entities))

    return F.when(
        F.octet_length(image) <= _FAST_PATH_MAX_BYTES,
        let(F.try_validate_utf8(image.cast("string")), extract_texts),
    )


def _element_pattern(depth: int) -> str:
    content_pattern = (
        f"{_CHAR_DATA_PATTERN}|{_element_pattern(depth - 1)}"
        if depth
        else _CHAR_DATA_PATTERN
    )
    text_pattern = f"<text{_ATTRIBUTES_PATTERN}>(?:{_CHAR_DATA_PATTERN})*+</text>"
    return rf"{text_pattern}|<(?!text[\s/>])(?<tag{depth}>{_NAME_PATTERN}){_ATTRIBUTES_PATTERN}(?:/>|>(?:{content_pattern})*+</\k<tag{depth}>>)"


def _parsed_texts(image: bytes | None) -> list[str] | None:
    if not image:
        return None
    try:
        root = ElementTree.fromstring(image)
    except (ElementTree.ParseError, LookupError, ValueError):
        return None
    return [
        "".join(node.itertext())
        for node in root.iter()
        if node.tag.rpartition("}")[2] == "text"
    ]
