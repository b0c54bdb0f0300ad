"""Named CSV dialects of the landing stages.

A dialect name encodes four settings, and the registry holds every
combination the stages use::

    S3_CSV_<COMMA|PIPE|SEMI_COLON>_<WO|WITH>_DOUBLE_QUOTES[_GZIP]_SKIP_HEADER_<n>

Records end in ``\\n``; an empty field is NULL. With double quotes a field may
be enclosed in ``"`` (``""`` stands for one quote, and newlines may appear
inside); without them quotes are ordinary data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

DELIMITERS = {"COMMA": ",", "PIPE": "|", "SEMI_COLON": ";"}

_NAME = re.compile(r"^S3_CSV_(COMMA|PIPE|SEMI_COLON)_(WO|WITH)_DOUBLE_QUOTES(_GZIP)?_SKIP_HEADER_(\d+)$")


@dataclass(frozen=True)
class CsvDialect:
    name: str
    delimiter: str
    quoted: bool
    gzip: bool
    skip_header: int

    def reader_options(self) -> dict[str, str]:
        """Options for Spark's own CSV reader over files in object storage."""
        return {
            "sep": self.delimiter,
            "quote": '"' if self.quoted else "\u0000",
            "escape": '"',
            "multiLine": str(self.quoted).lower(),
            "header": str(self.skip_header > 0).lower(),
            "nullValue": "",
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }


def dialect(name: str) -> CsvDialect:
    """The dialect a name describes."""
    m = _NAME.match(name.strip().upper())
    if m is None:
        raise ValueError(f"unknown file format {name!r}")
    return CsvDialect(name.strip().upper(), DELIMITERS[m.group(1)], m.group(2) == "WITH", bool(m.group(3)),
                      int(m.group(4)))


def _registry() -> dict[str, CsvDialect]:
    combos = [("COMMA", q, g) for q in ("WO", "WITH") for g in ("", "_GZIP")]
    combos += [(d, q, "") for d in ("PIPE", "SEMI_COLON") for q in ("WO", "WITH")]
    names = [f"S3_CSV_{d}_{q}_DOUBLE_QUOTES{g}_SKIP_HEADER_{h}" for d, q, g in combos for h in (0, 1)]
    return {n: dialect(n) for n in names}


DIALECTS = _registry()
