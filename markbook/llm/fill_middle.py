"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut in three at two units chosen by chance; a unit is a word with the
white space before it. The parts are then written with markers in another
order: prefix, suffix, middle, or suffix, prefix, middle.

Both cuts are ranks among the units, and what is needed is their place in code
points. An indexable skip list finds it: the links of its lanes carry how many
units and how many code points they pass. Chance is a hash of the document's id,
so a task that runs again cuts the same way.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markbook.llm.columns import slices, texts

_UNIT = r"(?:[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)"
#: Links of a lane that one link of the next lane passes; the lowest lane's
#: links pass as many units.
STRIDE = 32
_STRETCH = re.compile(_UNIT + f"{{1,{STRIDE}}}")
_UNITS = [re.compile(_UNIT + f"{{{n}}}") for n in range(STRIDE)]
_ONE = re.compile(_UNIT)
_MARKERS = re.compile("<[PSM]>")


class UnitList:
    """The units of a text as a skip list. ``lanes`` has the lowest lane first;
    a link is (units, code points) that it passes."""

    def __init__(self, text: str):
        self.text = text
        ends = [m.end() for m in _STRETCH.finditer(text)]
        lane = [(STRIDE, end - start) for start, end in zip([0, *ends], ends)]
        if lane:
            last = ends[-1] - lane[-1][1]
            lane[-1] = (sum(1 for _ in _ONE.finditer(text, last)), lane[-1][1])
        self.lanes = [lane]
        while len(lane) > STRIDE:
            lane = [tuple(map(sum, zip(*lane[i:i + STRIDE]))) for i in range(0, len(lane), STRIDE)]
            self.lanes.append(lane)

    def __len__(self) -> int:
        return sum(units for units, _ in self.lanes[-1])

    def place(self, rank: int) -> int:
        """Code points before the unit number ``rank``; all of them for the
        number of units."""
        at, units, chars = 0, rank, 0
        for lane in reversed(self.lanes):
            at *= STRIDE
            while at < len(lane) and lane[at][0] <= units:
                units -= lane[at][0]
                chars += lane[at][1]
                at += 1
        return _UNITS[units].match(self.text, chars).end() if units else chars


def rearranged(text: str, draws: tuple[int, int, int, int], percent: int,
               suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, code points of prefix and middle, and the text as written."""
    units = UnitList(text)
    n = len(units)
    if not n or draws[2] % 100 >= percent or _MARKERS.search(text):
        return n, "plain", None, None, text
    start, end = (units.place(rank) for rank in sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", start, end - start, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", start, end - start, f"<P>{prefix}<S>{suffix}<M>{middle}"


def with_missing_middles(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 42,
                         percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``documents`` with the columns ``n_units``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``; columns that are called so are replaced.

    About ``percent`` of a hundred texts are rearranged (``form`` psm or spm, the
    latter for ``suffix_first`` of a hundred), others stay as they are (plain):
    so do texts that hold a marker, and null texts, which count as empty. Rows
    with equal ids draw alike, those without an id as if it were ``None``."""
    names = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    kept = documents.drop(*names)
    at, key = kept.columns.index(text_column), kept.columns.index(id_column)

    def draws(value: object) -> tuple[int, ...]:
        digits = hashlib.sha256(f"{seed}:{value}".encode()).hexdigest()
        return tuple(int(digits[i:i + 8], 16) for i in range(0, 32, 8))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = texts(batch.column(at))
            for start, end in slices(column):
                part = batch.slice(start, end - start)
                rows = [rearranged(text, draws(i), percent, suffix_first)
                        for i, text in zip(part.column(key).to_pylist(), column[start:end].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(values, kind) for values, kind in zip(zip(*rows), types))],
                    names=[*part.schema.names, *names])

    new = T.StructType.fromDDL("n_units long, form string, prefix_chars long, middle_chars long, output string")
    return kept.mapInArrow(written, T.StructType(kept.schema.fields + new.fields))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    part = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
             .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
