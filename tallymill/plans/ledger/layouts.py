"""Event layouts, which describe how contract event arguments are encoded in raw logs."""

import logging
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from tallymill.plans.ledger.keccak import keccak256

logger = logging.getLogger(__name__)

# Maps each single-word ABI type to its kind and size in bytes.
_WORD_TYPES = {
    "address": ("address", 32),
    "bool": ("bool", 32),
    **{
        f"{kind}{8 * size}": (kind, size)
        for kind in ("uint", "int")
        for size in range(1, 33)
    },
    **{f"bytes{size}": ("fixed", size) for size in range(1, 33)},
}
_TYPE_PATTERN = re.compile(r"(?P<item>\w+)(?P<list>\[(?P<count>[1-9]\d{0,5})?\])?")
_DECLARATION_PATTERN = re.compile(
    r"(?P<type>\S+)(?P<indexed> indexed)?(?: (?P<name>\w+))?"
)


@dataclass(frozen=True)
class Argument:
    """An event argument that occupies ``words`` words starting at ``slot``.

    Slots are numbered across the topics after the first, followed by the data. The word of a ``dynamic``
    argument holds the byte offset of its length-prefixed content within the data. Integers and fixed-size byte
    strings use ``size`` bytes of a word. ``position`` is the argument's index in the declaration.
    """

    name: str
    kind: str
    size: int
    dynamic: bool
    words: int
    slot: int
    position: int


@dataclass(frozen=True)
class EventLayout:
    """An event's name, first topic, topic count and arguments, with indexed arguments listed first."""

    name: str
    topic: str
    topic_count: int
    arguments: tuple[Argument, ...]

    @classmethod
    def parse(cls, signature: str) -> "EventLayout":
        """Parse a signature such as ``Upgrade(address indexed owner, uint256[] ids)``. Tuples are not supported."""
        parsed = re.fullmatch(r"(\w+)\((.*)\)", signature.strip())
        declarations = (
            [
                _DECLARATION_PATTERN.fullmatch(text.strip())
                for text in parsed[2].split(",")
                if text
            ]
            if parsed
            else [None]
        )
        if not all(declarations):
            raise ValueError(f"not an event signature: {signature!r}")
        return cls.from_abi(
            {"name": parsed[1], "inputs": [match.groupdict() for match in declarations]}
        )

    @classmethod
    def from_abi(cls, event: Mapping) -> "EventLayout":
        """Build a layout from an ABI event. The first topic is its ``topic`` if set, otherwise its signature hash.

        Supports integers, addresses, bools, fixed-size byte strings, arrays of these, strings, bytes, and
        static tuples, which are flattened. Raises ``ValueError`` with the reason for anything else.
        """
        if event.get("anonymous"):
            raise ValueError("an anonymous event has no first topic to go by")
        inputs = event.get("inputs", [])
        members = [
            (bool(item.get("indexed")), member)
            for item in inputs
            for member in _flatten_abi_input(item)
        ]
        arguments, slot = [], 0
        for position, (_, member) in sorted(
            enumerate(members), key=lambda entry: not entry[1][0]
        ):
            arguments.append(Argument(*member, slot, position))
            slot += arguments[-1].words
        signature = f"{event['name']}({','.join(map(_canonical_type, inputs))})"
        topic = event.get("topic") or f"0x{keccak256(signature.encode()).hex()}"
        if not re.fullmatch("0x[0-9a-f]{64}", topic.lower()):
            raise ValueError(f"{topic!r} is not a topic")
        return cls(
            event["name"],
            topic.lower(),
            1 + sum(indexed for indexed, _ in members),
            tuple(arguments),
        )

    @property
    def words(self) -> int:
        """The number of argument words in the topics and data, excluding dynamic content."""
        return sum(argument.words for argument in self.arguments)

    @property
    def plain_kinds(self) -> list[str | None]:
        """Each argument's kind if it is a static, full-word value whose slot equals its index, otherwise None."""
        return [
            (
                item.kind
                if (item.slot, item.words, item.size, item.dynamic)
                == (index, 1, 32, False)
                else None
            )
            for index, item in enumerate(self.arguments)
        ]

    def __getitem__(self, name: str) -> Argument:
        return {argument.name: argument for argument in self.arguments}[name]


def _flatten_abi_input(
    item: Mapping, parent_path: str = ""
) -> Iterator[tuple[str, str, int, bool, int]]:
    """Yield ``(name, kind, size, dynamic, words)`` for an ABI input, or for each member if it is a tuple."""
    name = ".".join(filter(None, [parent_path, item.get("name")]))
    type_match = _TYPE_PATTERN.fullmatch(item["type"])
    if item.get("indexed") and item["type"] not in _WORD_TYPES:
        # Logs store only the hash of an indexed array, string or tuple.
        yield name, "fixed", 32, False, 1
    elif item["type"] in ("string", "bytes"):
        yield name, item["type"], 1, True, 1
    elif item["type"] == "tuple":
        members = [
            member
            for component in item["components"]
            for member in _flatten_abi_input(component, name)
        ]
        if any(dynamic for *_, dynamic, _ in members):
            raise ValueError(f"the tuple {name!r} does not lie in place")
        yield from members
    elif type_match and type_match["item"] in _WORD_TYPES:
        yield name, *_WORD_TYPES[type_match["item"]], type_match["list"] == "[]", int(
            type_match["count"] or 1
        )
    else:
        raise ValueError(f"cannot decode the type {item['type']!r}")


def _canonical_type(item: Mapping) -> str:
    base_type, bracket, array_suffix = item["type"].partition("[")
    if base_type == "tuple":
        return f"({','.join(map(_canonical_type, item['components']))}){bracket}{array_suffix}"
    if base_type not in (*_WORD_TYPES, "string", "bytes"):
        raise ValueError(f"cannot decode the type {item['type']!r}")
    return item["type"]


def layouts_from_abi(abi: Iterable[Mapping]) -> list[EventLayout]:
    """Build event layouts from a compiler-generated ABI, skipping invalid or unsupported events with a warning."""
    layouts = []
    for event in (entry for entry in abi if entry.get("type") == "event"):
        try:
            layouts.append(EventLayout.from_abi(event))
        except (KeyError, ValueError) as error:
            reason = f"it lacks {error}" if isinstance(error, KeyError) else error
            logger.warning("the event %s is unusable: %s", event.get("name"), reason)
    return layouts


# Events from the coin (ERC-20), NFT (ERC-721) and multi-token (ERC-1155) standards and the game's contracts.
COIN_TRANSFER = EventLayout.parse(
    "Transfer(address indexed from, address indexed to, uint256 value)"
)
NFT_TRANSFER = EventLayout.parse(
    "Transfer(address indexed from, address indexed to, uint256 indexed tokenId)"
)
TRANSFER_SINGLE = EventLayout.parse(
    "TransferSingle(address indexed operator, address indexed from, address indexed to, "
    "uint256 id, uint256 value)"
)
TRANSFER_BATCH = EventLayout.parse(
    "TransferBatch(address indexed operator, address indexed from, address indexed to, "
    "uint256[] ids, uint256[] values)"
)
KNOWN_EVENTS = (
    COIN_TRANSFER,
    NFT_TRANSFER,
    EventLayout.parse(
        "Approval(address indexed owner, address indexed spender, uint256 value)"
    ),
    EventLayout.parse(
        "Approval(address indexed owner, address indexed approved, uint256 indexed tokenId)"
    ),
    EventLayout.parse(
        "ApprovalForAll(address indexed owner, address indexed operator, bool approved)"
    ),
    TRANSFER_SINGLE,
    TRANSFER_BATCH,
    EventLayout.parse(
        "Create(uint256 tokenId, uint256 pic_id, string class, string name)"
    ),
    EventLayout.parse("Upgrade(uint256 tokenId, uint256 level)"),
    EventLayout.parse("Buy(address buyer, uint256[5] amounts)"),
    EventLayout.parse(
        "DetectNFT(address contractAddress, address detecter, uint256[] tokenIds, bool isContinue, "
        "uint256 blockStamp)"
    ),
    EventLayout.parse("ClaimToken(address claimer, uint256 amount, uint256 nonce)"),
)
