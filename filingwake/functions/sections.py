"""Sections of a filing, found by the item headings that open and close them."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


class Section(NamedTuple):
    """A section lies between two headings, given as upper-case ASCII patterns without groups."""

    name: str
    opening: str
    closing: str


# The item headings of forms 10-K and 10-Q, with room for numbering and punctuation between words.
MDA = Section(
    "mda",
    "ITEM.{0,20}MANAGEMENT.{0,10}DISCUSSION.{0,10}ANALYSIS.{0,10}OF.{0,10}FINANCIAL",
    "ITEM.{0,3}[0-9].{0,4}QUANTITATIVE",
)
MARKET_RISK = Section(
    "market_risk",
    "ITEM.{0,20}QUANTITATIVE.{0,10}AND.{0,10}QUALITATIVE.{0,10}DISCLOSURES.{0,10}ABOUT",
    "ITEM.{0,3}[0-9].{0,4}CONTROLS",
)
RISK_FACTORS = Section(
    "risk_factors",
    "ITEM.{0,20}RISK.{0,10}FACTORS.{0,10}",
    "ITEM.{0,3}[0-9].{0,4}UNREGISTERED",
)
SECTIONS = (MDA, MARKET_RISK, RISK_FACTORS)

# The letters outside ASCII that equal an ASCII letter when case is ignored.
_ASCII_CASE_EQUIVALENTS = {"\u0130": "I", "\u0131": "I", "\u017f": "S", "\u212a": "K"}

# What can be said of a section's parts: the field's type and its value.
_FIELD_EXTRACTORS = {
    "text": (
        "string",
        lambda parts: " ".join(parts).replace("\n", " ") if parts else None,
    ),
    "matches": ("int", len),
    "words": (
        "int",
        lambda parts: sum(len(part.split()) for part in parts) if parts else None,
    ),
}


def find_sections(
    text: Column,
    sections: Sequence[Section],
    fields: Sequence[str] = tuple(_FIELD_EXTRACTORS),
) -> Column:
    """A struct with one member per section, each a struct of the chosen `fields`.

    `text` is everything between each opening heading and the next closing one, in order, on one
    line and joined by spaces. `matches` counts these parts and `words` their words. Without a match,
    text and words are null.

    The result is that of the pattern `opening(.*?)closing` with case ignored. Searching for the two
    headings in turn is about three times as fast as `regexp_extract_all`, and stays linear on a text
    with many openings and no closing, where the single pattern is quadratic.
    """
    return make_section_finder(sections, fields)(text)


def make_section_finder(
    sections: Sequence[Section], fields: Sequence[str]
) -> Callable[[Column], Column]:
    """The function behind `find_sections`, which can also be registered for SQL."""
    members = ", ".join(f"{field}: {_FIELD_EXTRACTORS[field][0]}" for field in fields)
    result_type = ", ".join(f"{section.name} struct<{members}>" for section in sections)
    member_type = pa.struct(
        {field: pa.string() if field == "text" else pa.int32() for field in fields}
    )

    def describe(content: str) -> dict:
        folded = _fold_to_ascii_upper(content)
        found = {}
        for section in sections:
            parts = [
                content[start:stop]
                for start, stop in _find_section_spans(folded, section)
            ]
            found[section.name] = {
                field: _FIELD_EXTRACTORS[field][1](parts) for field in fields
            }
        return found

    def search(texts: pa.Array) -> pa.Array:
        found = [describe(content.as_py() or "") for content in texts]
        return pa.array(
            found, pa.struct({section.name: member_type for section in sections})
        )

    # The mark keeps the optimizer from repeating the search inside each filter on its result.
    return arrow_udf(search, result_type).asNondeterministic()


def extract_section_text(text: Column, section: Section) -> Column:
    """The text of one section, null when it isn't found."""
    return find_sections(text, [section], ["text"])[section.name]["text"]


def _fold_to_ascii_upper(content: str) -> bytes:
    """Upper-case ASCII with one byte per code point, so that positions carry over to `content`."""
    for twin, letter in _ASCII_CASE_EQUIVALENTS.items():
        content = content.replace(twin, letter)
    return content.encode("ascii", "replace").upper()


def _find_section_spans(folded: bytes, section: Section) -> Iterator[tuple[int, int]]:
    opening, closing, whole = (
        re.compile(pattern.encode(), re.DOTALL)
        for pattern in (
            section.opening,
            section.closing,
            f"{section.opening}(.*?){section.closing}",
        )
    )
    position = 0
    while (opened := opening.search(folded, position)) and (
        closed := closing.search(folded, opened.start())
    ):
        if closed.start() >= opened.end():
            yield opened.end(), closed.start()
        # Where the headings overlap, only the whole pattern can tell how far the opening's gaps reach.
        elif closed := whole.match(folded, opened.start()):
            yield closed.span(1)
        else:
            return
        position = closed.end()
