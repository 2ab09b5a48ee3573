"""All-against-all comparison inside groups of any size, in tasks of bounded memory.

The members of a group are dealt into tiles of about equal size. Each member lives in one tile
and visits half of the others, so every two members meet exactly once. A task holds the
residents of one tile and lets the visitors stream past in blocks: neither a large group nor a
hot key has to fit into memory, and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def tiles_to_meet(own: Column, tiles: Column) -> Column:
    """The tiles that a member of tile ``own`` of ``tiles`` goes to, its own first."""
    steps = F.filter(F.sequence(F.lit(0), F.floor(tiles / 2).cast("int")),
                     lambda d: (d * 2 < tiles) | (own * 2 < tiles) | (d == 0))
    return F.transform(steps, lambda d: (own + d) % tiles)


def deal(members: DataFrame, tiles: Column, by: list[str]) -> DataFrame:
    """Send members to the tiles where they live (``visitor`` false) or visit (true).

    ``tiles`` is the number of tiles of a member's group and ``by`` names its identity.
    """
    own = F.pmod(F.xxhash64(*by), tiles).cast("int")
    return (members.withColumn("_own", own).withColumn("_tiles", tiles.cast("int"))
            .withColumn("tile", F.explode(tiles_to_meet(F.col("_own"), F.col("_tiles"))))
            .withColumn("visitor", F.col("tile") != F.col("_own")).drop("_own", "_tiles"))


class Meeting:
    """What one tile does; subclasses keep the residents and compare."""

    def reside(self, rows: dict) -> Iterator[dict]:
        """Take in residents; they come first, in one or more blocks."""
        raise NotImplementedError

    def visit(self, rows: dict) -> Iterator[dict]:
        """Compare one block of visitors with all residents."""
        raise NotImplementedError

    def close(self) -> Iterator[dict]:
        """Called after a tile's last row."""
        return iter(())


def hold_meetings(dealt: DataFrame, keys: list[str], meeting: Callable[[], Meeting], schema: str,
                  texts: tuple[str, ...] = ()) -> DataFrame:
    """Bring the rows of each tile together and run a ``Meeting`` on it.

    Columns reach the meeting as numpy arrays, those named in ``texts`` as lists.
    """
    order = [*keys, "tile", "visitor"]
    out_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, at = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {name: column.to_pylist() if name in texts else column.to_numpy(zero_copy_only=False)
                    for name, column in zip(batch.schema.names, batch.columns, strict=True)}
            changed = np.zeros(batch.num_rows - 1, bool)
            for name in order:
                changed |= rows[name][1:] != rows[name][:-1]
            cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
            found = []
            for start, stop in zip(cuts, cuts[1:], strict=False):
                here = tuple(rows[name][start] for name in order[:-1])
                if here != at:
                    if current:
                        found.extend(current.close())
                    current, at = meeting(), here
                block = {name: column[start:stop] for name, column in rows.items()}
                found.extend(current.visit(block) if rows["visitor"][start] else current.reside(block))
            yield from _tables(found, out_schema)
        if current:
            yield from _tables(current.close(), out_schema)

    columns = [*order, *(c for c in dealt.columns if c not in order)]
    return (dealt.select(columns).repartition(*keys, "tile").sortWithinPartitions(*order)
            .mapInArrow(run, schema))


def _tables(found, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    found = list(found)
    if found:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([f[name] for f in found]), schema.field(name).type) for name in schema.names],
            schema=schema)


def local_links(linked: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join up everything a block of comparisons links, with at most one link per member.

    ``linked`` is a boolean matrix. Returns (member, smallest member joined to it in the block)
    for every member with a link. Replacing the block's links by these leaves the components
    as they are, however many pairs a group of near copies has.
    """
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    block = linked[np.ix_(rows, columns)]
    top, left = row_ids[rows], column_ids[columns]
    ids = np.unique(np.concatenate([top, left]))
    up, side = np.searchsorted(ids, top), np.searchsorted(ids, left)
    label = np.arange(len(ids))
    while True:
        before = label.copy()
        np.minimum.at(label, side, np.where(block, label[up][:, None], len(ids)).min(0, initial=len(ids)))
        np.minimum.at(label, up, np.where(block, label[side][None, :], len(ids)).min(1, initial=len(ids)))
        if (label == before).all():
            return ids, ids[label]
