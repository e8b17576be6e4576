"""Defaults shared by the jobs: providers, field aliases, kingdoms, windows.

Every default is a parameter somewhere; these are the values the production
jobs use.
"""

from __future__ import annotations

from dataclasses import dataclass

# Provider topics the ingest subscribes to, and the providers reports expect.
PROVIDERS: tuple[str, ...] = ("obis", "idigbio", "gbif")

# Report windows: tumbling, aligned to the Unix epoch.
WINDOW = "2 minutes"
WINDOW_SECONDS = 120

# Kingdom values counted by the kingdom reports, with their report columns.
PLANT, ANIMAL, FUNGI = "plantae", "animalia", "fungi"
KINGDOMS: tuple[str, ...] = (PLANT, ANIMAL, FUNGI)

# Label formats: dated labels for the first-generation reports, clock-time
# labels for the per-source summary.
DATED_LABEL = "yyyy-MM-dd HH:mm:ss"
CLOCK_LABEL = "HH:mm"

# Tolerant extraction aliases, in priority order, compared after lower-casing.
KINGDOM_ALIASES: tuple[str, ...] = ("dwc:kingdom", "kingdom", "taxonkingdom", "taxon_kingdom")
NAME_ALIASES: tuple[str, ...] = (
    "dwc:scientificname",
    "scientificname",
    "scientific_name",
    "acceptedscientificname",
    "canonicalname",
    "taxonname",
    "species",
)
TOLERANT_FIELDS: dict[str, tuple[str, ...]] = {"kingdom": KINGDOM_ALIASES, "scientific_name": NAME_ALIASES}
# Where providers give the place of a record.
LATITUDE_ALIASES: tuple[str, ...] = ("dwc:decimallatitude", "decimallatitude")
LONGITUDE_ALIASES: tuple[str, ...] = ("dwc:decimallongitude", "decimallongitude")
# What the analysis table holds besides, by Darwin Core name.
DARWIN_CORE_FIELDS: dict[str, tuple[str, ...]] = TOLERANT_FIELDS | {"latitude": LATITUDE_ALIASES, "longitude": LONGITUDE_ALIASES} | {
    name: (f"dwc:{key}", key) for name, key in (("phylum", "phylum"), ("genus", "genus"), ("event_date", "eventdate"), ("depth", "depth"))}
# The member that holds a record's own id, by provider (exact, top level only).
RECORD_ID_KEYS: dict[str, str] = {"gbif": "key", "idigbio": "dwc:occurrenceID", "obis": "id"}
# The one wrapper object searched after the top level (exact, case-sensitive).
WRAPPER_KEY = "data"

# Records published before this instant were landed by the first-generation extraction.
FIRST_GENERATION_END = "2026-03-15T00:00:00Z"

# Strict (first-generation) extraction: four exact keys, first non-null wins.
STRICT_KINGDOM_KEYS: tuple[str, ...] = ("dwc:kingdom", "kingdom")
STRICT_NAME_KEYS: tuple[str, ...] = ("dwc:scientificName", "scientificname")

# Cleaned values that mean "no value".
NULL_WORDS: tuple[str, ...] = ("", "null", "none", "nan")

# Characters Python's str.strip() removes, as code point ranges: the Unicode
# whitespace set U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
_WHITESPACE_RANGES = (
    (0x0009, 0x000D), (0x001C, 0x0020), (0x0085, 0x0085), (0x00A0, 0x00A0),
    (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F),
    (0x205F, 0x205F), (0x3000, 0x3000),
)
UNICODE_WHITESPACE = "".join(chr(c) for lo, hi in _WHITESPACE_RANGES for c in range(lo, hi + 1))
# Whitespace allowed around a JSON text.
JSON_WHITESPACE = " \t\n\r"


@dataclass(frozen=True)
class Provider:
    """How a provider's paged API lays out its records."""

    source: str
    records_key: str  # "results" or "items.data"
    page_size: int = 300
    max_pages: int | None = 720
    restarts_at_end: bool = False


PROVIDER_PRESETS: dict[str, Provider] = {
    "gbif": Provider("gbif", "results", 300, None, True),
    "idigbio": Provider("idigbio", "items.data", 300, 720, False),
    "obis": Provider("obis", "results", 300, 720, False),
}
