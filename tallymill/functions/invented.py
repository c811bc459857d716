"""Generate synthetic values deterministically from a seed and a row key.

``rand`` depends on how rows are partitioned. Hashing the key gives the same value on any cluster and across
task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word lists for generating synthetic names and text.
FIRST_NAMES = """
    Ada Amir Bea Bruno Carla Chen Dara Diego Elin Emeka Farah Felix Greta Hana Hugo Ines Ivan Jia Jonas Kemi
    Lars Leila Mara Milo Nadia Noor Olga Omar Priya Quinn Rosa Sami Tariq Tess Uma Viktor Wen Yara Yusuf Zoe
""".split()
LAST_NAMES = """
    Abbott Baker Berg Carter Castro Dalton Duarte Ellis Fischer Garcia Hale Haddad Ito Jensen Kaur Keller Lopez
    Lund Mensah Moreau Nakamura Novak Okafor Park Petrov Reyes Rossi Sato Silva Turner Varga Walsh Young Zhang
""".split()
NAME_NOUNS = """
    Alder Amber Ash Birch Brook Cedar Clay Copper Elm Fern Flint Glen Granite Harbor Hazel Heath Iron Lake Maple
    Marsh Meadow Mill Oak Pine Reed Ridge River Rowan Silver Spring Stone Willow
""".split()
INDUSTRIES = "Analytics Builders Energy Foods Freight Labs Media Motors Systems Textiles Trading Works".split()
COMPANY_SUFFIXES = "Co. Group Inc. Ltd.".split()
CITY_SUFFIXES = "bridge bury dale field ford haven port ton ville wood".split()

_PHONE_NUMBER_COUNT = 10**10
# Coprime to ten, so multiplying by it permutes the ten-digit numbers.
_PHONE_STRIDE = 738_916_543


class Draws:
    """Per-row pseudorandom value generator. ``draws["name"]`` derives an independent named random stream."""

    def __init__(self, seed: int, *key: Column | str, purpose: str = ""):
        self._seed = seed
        self._key = key
        self._purpose = purpose

    def __getitem__(self, purpose: str) -> "Draws":
        return Draws(self._seed, *self._key, purpose=f"{self._purpose}/{purpose}")

    def integer(self, low: int, high: int | Column) -> Column:
        """Return a pseudorandom bigint between ``low`` and ``high``, inclusive."""
        return (
            F.pmod(
                F.xxhash64(F.lit(f"{self._seed}{self._purpose}"), *self._key),
                high - low + 1,
            )
            + low
        )

    def fraction(self) -> Column:
        return self.integer(0, 2**53) / 2**53

    def choice(self, values: Sequence) -> Column:
        if not values:
            return F.lit(None)
        return F.get(F.lit(list(values)), self.integer(0, len(values) - 1).cast("int"))

    def person(self) -> Column:
        return F.concat_ws(
            " ", self["first"].choice(FIRST_NAMES), self["last"].choice(LAST_NAMES)
        )

    def company(self) -> Column:
        return F.concat_ws(
            " ",
            self["name"].choice(NAME_NOUNS),
            self["trade"].choice(INDUSTRIES),
            self["form"].choice(COMPANY_SUFFIXES),
        )

    def city(self) -> Column:
        return F.concat(
            self["stem"].choice(NAME_NOUNS), self["ending"].choice(CITY_SUFFIXES)
        )

    def sentence(self, num_words: int = 6) -> Column:
        first, *rest = (self[str(i)].choice(NAME_NOUNS) for i in range(num_words))
        return F.concat(F.concat_ws(" ", first, *map(F.lower, rest)), F.lit("."))


def unique_phone(row_id: Column) -> Column:
    """Return an 11-digit number starting with 1 that is unique across any ten billion consecutive IDs."""
    return (
        F.pmod(F.pmod(row_id, _PHONE_NUMBER_COUNT) * _PHONE_STRIDE, _PHONE_NUMBER_COUNT)
        + _PHONE_NUMBER_COUNT
    )
