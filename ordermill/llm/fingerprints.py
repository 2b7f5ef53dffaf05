"""Document fingerprints: invertible Bloom lookup sketches of a text's paragraphs.

Each paragraph's digest is added to three cells of a sketch. Where one version's sketch is
subtracted from another's, what they share cancels out, and peeling recovers the digests
that differ. A sketch has as many parts as its text needs. If two of different size are compared, the
smaller is made anew in the larger size. Parts in which peeling gets stuck are split until it does not; the
others stay as they are. All of it is SQL functions over a row's own values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.columns import let
from ordermill.llm.text import with_results

# A part has three rows of WIDTH cells, and about so many of a text's digests at most.
WIDTH = 16
PART_DIGESTS = 8
_BITS = WIDTH.bit_length() - 1

# A sketch of level n has SPLIT**n parts.
SPLIT = 4
_SPLIT_BITS = SPLIT.bit_length() - 1

# Levels by which a part is split until it can be peeled. With so many parts, no two digests share one.
GROWTH = 18
ROUNDS = 8

KEYS, CELLS = "array<bigint>", "array<struct<cell: int, n: int, key: bigint, check: int>>"


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs; long ones count by sentence. NULL has none."""
    parts = F.split(F.coalesce(text, F.lit("")), r"\n+|(?<=[.!?])\x20+", -1)
    return F.array_distinct(F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.xxhash64(p)))


def _entries(keys: Column, sign: Column | int = 1) -> Column:
    """The three cells that each key goes to, told by four of its bits for each row."""

    def cell(k: Column, row: int) -> Column:
        place = F.shiftright(k, 40 + _BITS * row).bitwiseAND(F.lit(WIDTH - 1).cast("bigint")).cast("int") + row * WIDTH
        return F.struct(place.alias("cell"), F.lit(sign).cast("int").alias("n"), k.alias("key"), F.hash(k).alias("check"))

    return F.flatten(F.transform(keys, lambda k: F.array(*[cell(k, row) for row in range(3)])))


def _summed(entries: Column) -> Column:
    """Entries of the same cell as one: a sum of signs and two sums by exclusive or. Empty cells are left out."""

    def both(a: Column, b: Column) -> Column:
        return F.struct(a["cell"].alias("cell"), (a["n"] + b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check"))

    def add(state: Column, entry: Column) -> Column:
        joined = F.struct(state["done"].alias("done"), both(state["last"], entry).alias("last"))
        return F.when(state["last"]["cell"] == entry["cell"], joined).otherwise(F.struct(F.concat(state["done"], F.array(state["last"])).alias("done"), entry.alias("last")))

    nothing = F.struct(F.lit(-1).alias("cell"), F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("key"), F.lit(0).alias("check"))
    start = F.struct(F.array().cast(CELLS).alias("done"), nothing.alias("last"))
    cells = F.aggregate(F.sort_array(entries), start, add, lambda s: F.concat(s["done"], F.array(s["last"])))
    return F.filter(cells, lambda c: (c["n"] != 0) | (c["key"] != 0) | (c["check"] != 0))


def level(digests: Column) -> Column:
    """The sketch size that so many digests need."""
    return F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.size(digests), F.lit(1)) / PART_DIGESTS) / _SPLIT_BITS)).cast("int")


def _split(keys: Column, step: Column) -> Column:
    """Digests dealt to SPLIT groups by the bits of one level."""
    own = lambda i: F.filter(keys, lambda k: F.call_function("shiftright", k, step * _SPLIT_BITS).bitwiseAND(F.lit(SPLIT - 1).cast("bigint")) == i)
    return F.array(*[own(i) for i in range(SPLIT)])


def _groups(digests: Column, size: Column) -> Column:
    """Digests dealt to the parts of a sketch by their lowest bits, two at a time."""
    steps = F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.array(digests), lambda groups, step: F.flatten(F.transform(groups, lambda keys: _split(keys, step))))


def sketch(digests: Column, size: Column) -> Column:
    """An array of parts, each with its cells."""
    return F.transform(_groups(digests, size), lambda keys: _summed(_entries(keys)))


def peeled(part: Column) -> Column:
    """The digests in which a part of a difference consists, or NULL if they can't be told."""

    def keys(cells: Column, sign: int) -> Column:
        return F.array_distinct(F.transform(F.filter(cells, lambda c: (c["n"] == sign) & (F.hash(c["key"]) == c["check"])), lambda c: c["key"]))

    def step(state: Column, _: Column) -> Column:
        taken = lambda f: F.struct(_summed(F.concat(state["cells"], _entries(f["left"], -1), _entries(f["right"]))).alias("cells"), F.concat(state["found"], f["left"], f["right"]).alias("found"))
        known = F.struct(keys(state["cells"], 1).alias("left"), keys(state["cells"], -1).alias("right"))
        further = let(known, lambda f: F.when(F.size(f["left"]) + F.size(f["right"]) > 0, taken(f)).otherwise(state))
        return F.when(F.size(state["cells"]) == 0, state).otherwise(further)

    start = F.struct(part.alias("cells"), F.array().cast(KEYS).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.when(F.size(s["cells"]) == 0, s["found"]))


def subtracted(left: Column, right: Column) -> Column:
    """The difference of two sketches of one size."""
    negative = lambda cells: F.transform(cells, lambda c: F.struct(c["cell"].alias("cell"), (-c["n"]).alias("n"), c["key"].alias("key"), c["check"].alias("check")))
    return F.zip_with(left, right, lambda a, b: _summed(F.concat(a, negative(b))))


def sketched(digests: Column) -> Column:
    """Digests with their sketch, in the size that they need."""
    return let(digests, lambda d: F.struct(d.alias("digests"), level(d).alias("level"), sketch(d, level(d)).alias("sketch")))


def difference(left: Column, right: Column) -> Column:
    """Digests that only one of two texts has, recovered from their sketches (see ``sketched``)."""
    return let(F.struct(left.alias("left"), right.alias("right")), lambda texts: _difference(texts["left"], texts["right"]))


def _difference(left: Column, right: Column) -> Column:
    at = lambda text, size: F.when(text["level"] == size, text["sketch"]).otherwise(sketch(text["digests"], size))
    pair = lambda a, b: F.struct(a.alias("left"), b.alias("right"))
    larger = F.greatest(left["level"], right["level"])

    def smaller_parts(state: Column, step: Column) -> Column:
        pairs = F.flatten(F.transform(state["stuck"], lambda p: F.zip_with(_split(p["left"], step), _split(p["right"], step), pair)))
        tried = F.transform(pairs, lambda p: F.struct(p.alias("pair"), peeled(_summed(F.concat(_entries(p["left"]), _entries(p["right"], -1)))).alias("found")))
        return F.when(F.size(state["stuck"]) == 0, state).otherwise(let(tried, lambda t: sorted_out(state["found"], t)))

    def sorted_out(found: Column, tried: Column) -> Column:
        new = F.flatten(F.transform(F.filter(tried, lambda t: t["found"].isNotNull()), lambda t: t["found"]))
        return F.struct(F.concat(found, new).alias("found"), F.transform(F.filter(tried, lambda t: t["found"].isNull()), lambda t: t["pair"]).alias("stuck"))

    def unstuck(parts: Column) -> Column:
        pairs = F.zip_with(_groups(left["digests"], larger), _groups(right["digests"], larger), pair)
        start = sorted_out(F.array().cast(KEYS), F.zip_with(pairs, parts, lambda p, found: F.struct(p.alias("pair"), found.alias("found"))))
        return F.aggregate(F.sequence(larger, larger + GROWTH - 1), start, smaller_parts, lambda s: F.when(F.size(s["stuck"]) == 0, s["found"]))

    parts = F.transform(subtracted(at(left, larger), at(right, larger)), peeled)
    return let(parts, lambda p: F.when(F.forall(p, lambda found: found.isNotNull()), F.flatten(p)).otherwise(unstuck(p)))


def likeness(left: Column, right: Column) -> Column:
    """Share of two texts' paragraph digests that both have, from 0 to 1; 1 if neither has any."""
    both = F.size(left["digests"]) + F.size(right["digests"])
    return let(F.size(difference(left, right)), lambda d: F.when(both == 0, 1.0).otherwise((both - d) / (both + d)))


def packed(text_sketch: Column) -> Column:
    """A sketch as text: per part its number of cells, then the cells, all in base 64."""
    digits = lambda value, n: F.lpad(F.hex(value), n, "0")
    place = lambda c: F.shiftleft(c["cell"], 16).bitwiseOR(c["n"].bitwiseAND(F.lit(0xFFFF)))
    cell = lambda c: F.concat(digits(place(c), 6), digits(c["key"], 16), digits(c["check"].cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)), 8))
    parts = F.transform(text_sketch, lambda cells: F.concat(digits(F.size(cells), 2), F.array_join(F.transform(cells, cell), "")))
    return F.translate(F.base64(F.unhex(F.array_join(parts, ""))), "\r\n", "")


def compare(df: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """``df`` with the ``fingerprint`` of ``text`` and, for each column and name in ``others``, that column's
    ``<name>_fingerprint`` and ``near_<name>``, how alike it is to ``text`` from 0 to 1.

    Equal texts have equal fingerprints. NULL and empty texts have no paragraphs: they are wholly alike among
    themselves and unlike all others. Every row is compared on its own; columns named like a result are replaced."""
    columns = [text, *others]

    def results(sketches: Column) -> Column:
        own = [packed(sketches[0]["sketch"]).alias("fingerprint")]
        for i, name in enumerate(others.values(), 1):
            own += [packed(sketches[i]["sketch"]).alias(f"{name}_fingerprint"), likeness(sketches[0], sketches[i]).alias(f"near_{name}")]
        return F.struct(*own)

    # The digests are a column of their own, so that texts are split once.
    digested = df.withColumn("_digests", F.array(*[paragraph_digests(F.col(c)) for c in columns]))
    compared = digested.withColumn("_compared", let(F.transform("_digests", sketched), results))
    names = ["fingerprint", *[n for name in others.values() for n in (f"{name}_fingerprint", f"near_{name}")]]
    return with_results(compared, {n: F.col(f"_compared.{n}") for n in names}).drop("_digests", "_compared")
