"""Parse token metadata: JSON in a base64 data URI, with an SVG image in a nested data URI."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.json_paths import text_if_type, with_values
from tallymill.functions.svg import with_svg_texts

SHIP_CONTRACT = "ship"
TRAIT_COLUMNS = ["ship_class", "ship_name", "hull_type"]


def decode_data_uri(uri: Column, media_type: str) -> Column:
    """Decode a base64 data URI. Returns null if it is malformed, truncated or not of ``media_type``."""
    prefix = f"data:{media_type};base64,"
    encoded = F.substr(uri, F.lit(len(prefix) + 1))
    is_valid_base64 = (F.octet_length(encoded) % 4 == 0) & encoded.rlike(
        r"^[A-Za-z0-9+/]*+={0,2}\z"
    )
    return F.when(uri.startswith(prefix) & is_valid_base64, F.unbase64(encoded))


def with_metadata(reports: DataFrame) -> DataFrame:
    """Replace ``token_uri`` with ``readable``, ``meta_name``, ``meta_description`` and ``image_texts``."""
    json_text = F.try_validate_utf8(
        decode_data_uri(F.col("token_uri"), "application/json").cast("string")
    )
    parsed = with_values(
        reports,
        "_meta",
        json_text,
        {name: [name] for name in ("name", "description", "image")},
    )
    metadata_columns = {
        "readable": F.isnotnull("_meta"),
        "meta_name": text_if_type(F.col("_meta.name"), "string"),
        "meta_description": text_if_type(F.col("_meta.description"), "string"),
        "image_texts": text_if_type(F.col("_meta.image"), "string"),
    }
    image = decode_data_uri(F.col("image_texts"), "image/svg+xml")
    flattened = parsed.withColumns(metadata_columns).drop("_meta", "token_uri")
    return with_svg_texts(flattened, "image_texts", image)


def with_traits(tokens: DataFrame) -> DataFrame:
    """Replace ``token_uri`` with the registry's trait columns.

    Ship metadata stores the class in ``name`` and the ship's name in ``description``. For other tokens, the
    type is the first text element of the image.
    """
    is_ship = F.col("contract") == SHIP_CONTRACT
    return with_metadata(tokens).select(
        *tokens.drop("token_uri").columns,
        F.when(is_ship, F.col("meta_name")).alias("ship_class"),
        F.when(is_ship, F.col("meta_description")).alias("ship_name"),
        F.when(~is_ship, F.get("image_texts", 0)).alias("hull_type"),
    )
