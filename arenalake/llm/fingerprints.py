"""Compare versions of documents by invertible sketches of their paragraphs.

A sketch is three tables of cells. Each distinct paragraph (a sentence or line)
adds one to a count and its digest to two sums in one cell of every table.
Subtracting the sketches of two versions leaves only what differs. A cell with
one paragraph left then shows its digest, which is taken out of its other cells,
and so on until the sketch is empty.

A fingerprint is a sketch for each small group of a text's paragraphs, with as many
groups as their number asks for. That is a power of two, so neighbouring sizes can be
compared: groups of the longer text are added up until both have as many. Where two
fingerprints differ by more than they can show, larger sketches are made from the
paragraphs: in finer groups, and with more cells for each group that fails.

Everything here is column expressions, so it runs inside Spark's own plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLES = 3
#: Cells in each table: of the sketch of a group of paragraphs, and of its retries.
WIDE, WIDER = 4, (8, 32)
#: Paragraphs for each group: of one text in its fingerprint at most, on average, and of both versions in larger sketches.
GROUP = 4
ROUNDS = 8


def digests(text: Column) -> Column:
    """The distinct paragraph digests of a text; null counts as empty, which has one empty paragraph."""
    return F.array_distinct(F.transform(F.split(F.coalesce(text, F.lit("")), r"\n|(?<=[.!?]) "), lambda p: F.xxhash64(p)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _cell(count: Column, key: Column, check: Column) -> Column:
    return F.struct(count.cast("int").alias("n"), key.alias("k"), check.alias("c"))


def _place(key: Column, table: int | Column, width: int) -> Column:
    """The cell of ``key`` in a table: other bits of the digest for each."""
    return F.pmod(F.xxhash64(key, F.lit(table) if isinstance(table, int) else table), F.lit(width)).cast("int")


def _changes(keys: Column, sign: int, width: int) -> Column:
    """Each paragraph as a change to its cells."""
    return F.transform(keys, lambda k: F.struct(F.lit(sign).alias("n"), k.alias("k"), F.xxhash64(k, F.lit(7)).alias("c"), F.array(*(_place(k, t, width) + t * width for t in range(TABLES))).alias("at")))


def _apply(cells: Column, changes: Column) -> Column:
    """Cells after adding every change to those it names."""
    add = lambda cell, x: _cell(cell["n"] + x["n"], cell["k"].bitwiseXOR(x["k"]), cell["c"].bitwiseXOR(x["c"]))
    return F.transform(cells, lambda cell, i: F.aggregate(F.filter(changes, lambda x: F.array_contains(x["at"], i)), cell, add))


def sketch(keys: Column, width: int = WIDE) -> Column:
    """The cells of paragraph digests."""
    empty = F.array_repeat(_cell(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long")), TABLES * width)
    return _let(_changes(keys, 1, width), lambda changes: _apply(empty, changes))


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: _cell(x["n"] - y["n"], x["k"].bitwiseXOR(y["k"]), x["c"].bitwiseXOR(y["c"])))


def written(groups: Column) -> Column:
    """A fingerprint as text: count, digest and check of every cell in hexadecimal, nothing for an empty cell."""
    cell = lambda c: F.when((c["n"] == 0) & (c["k"] == 0) & (c["c"] == 0), "").otherwise(F.concat_ws(".", F.hex(c["n"]), F.hex(c["k"]), F.hex(c["c"])))
    return F.array_join(F.transform(groups, lambda cells: F.array_join(F.transform(cells, cell), "-")), "/")


def read(text: Column) -> Column:
    """The fingerprint that ``written`` made a text of."""
    number = lambda part: F.coalesce(F.conv(part, 16, -10).cast("long"), F.lit(0).cast("long"))
    cell = lambda c: _let(F.split(c, r"\."), lambda x: _cell(number(F.get(x, F.lit(0))), number(F.get(x, F.lit(1))), number(F.get(x, F.lit(2)))))
    return F.transform(F.split(text, "/"), lambda group: F.transform(F.split(group, "-"), cell))


def peeled(cells: Column, width: int) -> Column:
    """The paragraph digests that differ, taken out of subtracted ``cells``; null if some can't be told apart."""
    pure = lambda cs: F.array_distinct(F.transform(F.filter(cs, lambda c: (F.abs(c["n"]) == 1) & (c["c"] == F.xxhash64(c["k"], F.lit(7)))), lambda c: F.struct(c["n"], c["k"])))
    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"))

    def step(state: Column, _: Column) -> Column:
        def take(found: Column) -> Column:
            out = F.transform(found, lambda f: F.struct((-f["n"]).alias("n"), f["k"].alias("k"), F.xxhash64(f["k"], F.lit(7)).alias("c"), F.array(*(_place(f["k"], t, width) + t * width for t in range(TABLES))).alias("at")))
            rest = _let(out, lambda changes: _apply(state["cells"], changes))
            return F.when(F.size(found) == 0, state).otherwise(F.struct(rest.alias("cells"), F.concat(state["found"], F.transform(found, lambda f: f["k"])).alias("found")))

        return _let(pure(state["cells"]), take)

    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)
    return _let(end, lambda s: F.when(~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["k"] != 0)), s["found"]))


def _told(cells: Column) -> Column:
    """How many paragraphs the subtracted sketch of a group holds; null if they can't be told apart."""

    def table(t: int) -> Column:
        """The number of paragraphs, if no two meet in table ``t``."""
        own = F.slice(cells, t * WIDE + 1, WIDE)
        alone = lambda c: (F.abs(c["n"]) == 1) & (c["c"] == F.xxhash64(c["k"], F.lit(7)))
        return F.when(F.forall(own, lambda c: (c["n"] == 0) & (c["k"] == 0) | alone(c)), F.size(F.filter(own, lambda c: c["n"] != 0)))

    return F.coalesce(*map(table, range(TABLES)), F.array_size(peeled(cells, WIDE)))


def apart(a: Column, b: Column) -> Column:
    """How many paragraphs are in only one of two fingerprints; null if they differ by more than they can show."""
    groups = F.least(F.size(a), F.size(b))
    add = lambda x, y: F.zip_with(x, y, lambda c, d: _cell(c["n"] + d["n"], c["k"].bitwiseXOR(d["k"]), c["c"].bitwiseXOR(d["c"])))

    def folded(of: Column, g: Column) -> Column:
        more = F.when(F.size(of) > groups + g, F.sequence(g + groups, F.size(of) - 1, groups)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(more, of[g], lambda cells, i: add(cells, of[i]))

    total = lambda n, g: F.when(n.isNotNull(), n + _let(subtract(folded(a, g), folded(b, g)), _told))
    return F.aggregate(F.sequence(F.lit(0), groups - 1), F.lit(0), total)


def _signed(keys: Column, n: int) -> Column:
    return F.transform(keys, lambda k: F.struct(k.cast("long").alias("k"), F.lit(n).alias("n")))


def _grouped(rows: DataFrame, by: list[str], others: list[str], sides: list[tuple[Column, Column]], *more: Column) -> DataFrame:
    """The cells of each group of each of ``sides`` (number of groups, signed digests); side -1 brings the ``others``."""
    parts = [F.struct(F.lit(i).alias("side"), groups.alias("groups"), keys.alias("keys")) for i, (groups, keys) in enumerate([(F.lit(1), _signed(F.array(F.lit(0)), 0)), *sides], -1)]
    each = rows.select(*by, F.struct(*others).alias("_others"), F.explode(F.array(*parts)).alias("_s"))
    each = each.select(*by, F.when(F.col("_s.side") < 0, F.col("_others")).alias("_others"), F.col("_s.side").alias("_side"), F.col("_s.groups").alias("_groups"), F.explode("_s.keys").alias("_x"))
    each = each.select(*by, "_others", "_side", F.pmod("_x.k", "_groups").alias("_group"), F.col("_x.k").alias("_k"), F.col("_x.n").alias("_n"), F.xxhash64("_x.k", F.lit(7)).alias("_c"), *(_place(F.col("_x.k"), t, WIDE).alias(f"_at{t}") for t in range(TABLES)))
    cells = []
    for t in range(TABLES):
        for w in range(WIDE):
            here = lambda value, t=t, w=w: F.when((F.col(f"_at{t}") == w) & (F.col("_n") != 0), F.col(value)).otherwise(F.lit(0))
            cells.append(_cell(F.sum(here("_n")), F.bit_xor(here("_k")), F.bit_xor(here("_c"))))
    return each.groupBy(*by, "_side", "_group").agg(F.any_value("_others", F.lit(True)).alias("_others"), F.array(*cells).alias("_cells"), *more)


def with_fingerprints(rows: DataFrame, by: list[str], of: dict[str, str]) -> DataFrame:
    """``rows`` with a fingerprint column for each of ``of``, made of the digest column that it names.

    ``by`` tells all rows apart. Where ``rows`` are already dealt by some of these columns, nothing is shuffled.
    """
    sides = []
    for keys in of.values():
        groups = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.size(keys) / GROUP, F.lit(1.0))))).cast("int")
        sides.append((groups, F.concat(_signed(F.col(keys), 1), _signed(F.sequence(F.lit(0), groups - 1), 0))))  # groups without paragraphs too
    found = _grouped(rows, by, [c for c in rows.columns if c not in by], sides).groupBy(*by)
    made = (F.transform(F.sort_array(F.collect_list(F.when(F.col("_side") == i, F.struct("_group", "_cells")))), lambda x: x["_cells"]).alias(name) for i, name in enumerate(of))
    return found.agg(F.any_value("_others", F.lit(True)).alias("_others"), *made).select(*by, "_others.*", *of)


def compared(rows: DataFrame, by: list[str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with a column for each of ``pairs``: how many digests are in only one of the two columns it names; null if one is null.

    ``by`` tells all rows apart. Where ``rows`` are already dealt by some of these
    columns, nothing is shuffled. The paragraphs of both versions fall into small
    groups by digest, the same for both; adding one version's and taking away the
    other's makes the subtracted sketch of each group. One that can't be peeled is
    made anew with more cells.
    """
    others = [c for c in rows.columns if c not in (*by, *sum(pairs.values(), ()))]
    sides = [(F.ceil((F.size(a) + F.size(b)) / GROUP).cast("int"), F.concat(_signed(F.col(a), 1), _signed(F.col(b), -1))) for a, b in pairs.values()]
    found = _grouped(rows, by, others, sides, F.collect_list(F.struct(F.col("_k").alias("k"), F.col("_n").alias("n"))).alias("_keys"))
    side = lambda n: F.transform(F.filter("_keys", lambda x: x["n"] == n), lambda x: x["k"])
    larger = [F.array_size(peeled(subtract(sketch(side(1), w), sketch(side(-1), w)), w)) for w in WIDER]
    last = F.size(F.array_except(side(1), side(-1))) + F.size(F.array_except(side(-1), side(1)))  # beyond the largest sketch
    counted = found.select(*by, "_others", "_side", F.coalesce(_told(F.col("_cells")), *larger, last).alias("_apart")).groupBy(*by)
    counted = counted.agg(F.any_value("_others", F.lit(True)).alias("_others"), *(F.sum(F.when(F.col("_side") == i, F.col("_apart"))).alias(name) for i, name in enumerate(pairs)))
    return counted.select(*by, "_others.*", *pairs)


def likeness(a: Column, b: Column, different: Column) -> Column:
    """Share of the paragraphs of both versions that they have in common, from 0 to 1, by the paragraphs of each."""
    total = a + b
    return (total - different) / (total + different)
