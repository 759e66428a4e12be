"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Numbers, capitalised words and units of measure become typed placeholders. Windows of five
template words are hash-joined with those of the benchmark. So are windows of lower-cased words
in which only numbers and units are placeholders, as capitals tell no names in headings or
shouted text. A match counts if most windows of an item line up in one place and its old values
map to new ones consistently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import Words, mix, sliced, split_words, utf8, windows
from marketlens.llm.sketches import is_set, raise_slots, repeated_slots

# Words that state a unit when they follow a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres g kg mg gram grams lb lbs pound pounds ounce ounces "
    "ton tons ml l liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars euro euros cent cents degree degrees"
).split()
NUMBER, NAME, UNIT = mix(np.arange(1, 4))
FILTER_BITS = 1 << 24
MOST_SLOTS = 3


def letters_only(data: np.ndarray) -> np.ndarray:
    """True for bytes that separate words: all ASCII but letters and digits, unless it is a point or comma inside a number."""
    table = np.ones(256, bool)
    table[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
    blank = table[data]
    digit = (data >= 48) & (data < 58)
    if len(data) > 2:
        blank[1:-1] &= ~(((data[1:-1] == 44) | (data[1:-1] == 46)) & digit[:-2] & digit[2:])
    return blank


def template(data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words with placeholders for slots, and the hash of each slot's own word (0: not a slot)."""
    words = split_words(data, bounds, lower=True, blank=letters_only(data))
    if not len(words.hash):
        return words, words.hash
    first, second = data[words.start], data[np.minimum(words.start + 1, len(data) - 1)]
    number = (first >= 48) & (first < 58)
    # Capital letters are A-Z and, in UTF-8, C3 80 to C3 9E.
    name = (first >= 65) & (first < 91) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    text = "".join(UNITS).encode()
    units = split_words(np.frombuffer(text, np.uint8), np.cumsum([0, *map(len, UNITS)])).hash
    unit = np.isin(words.hash, units) & np.append(False, number[:-1] & (words.row[1:] == words.row[:-1]))
    values = np.where(number | name | unit, words.hash, 0).astype(np.uint64)
    words.hash = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, words.hash)))
    return words, values


def _windows(batch: pa.RecordBatch, text: str, size: int) -> tuple[np.ndarray, ...]:
    """Hash, row, place, slot values and level of all windows.

    Each place has a window in which names are slots, unless it is mostly slots (level 0 if it
    has), and one of lower-cased words. The latter is hashed by its values if numbers and units
    alone make it mostly slots (level 2, otherwise 1). Where both are equal, one is returned.
    """
    words, values = template(*utf8(batch.column(text)))
    hashes, at = windows(words.hash, words.row, size)
    if not len(at):
        return hashes, at, at, np.empty((0, size), np.uint64), at
    # Lower case has no names, and the same words in the same places.
    plain, numbers = template(*utf8(pc.utf8_lower(batch.column(text))))
    lower, exact = (windows(x, plain.row, size)[0] for x in (plain.hash, np.where(numbers != 0, numbers, plain.hash)))
    slots, fixed = (np.lib.stride_tricks.sliding_window_view(x, size)[at] for x in (values, numbers))
    most = min(MOST_SLOTS, size - 1)
    few, many = (slots != 0).sum(axis=1) <= most, (fixed != 0).sum(axis=1) > most
    lower = np.where(many, exact, lower)
    level = np.where(few, 0, np.where(many, 2, 1))
    other = ~few | (lower != hashes)
    row, place = words.row[at], at - np.searchsorted(words.row, words.row[at])
    return tuple(np.concatenate([x[few], y[other]]) for x, y in ((hashes, lower), (row, row), (place, place), (slots, fixed), (level, level)))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", size: int = 5, coverage: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item found in it: ``id``, ``item``, ``coverage``, ``n_changed``.

    ``coverage`` is the share of the item's windows that line up in one passage of the
    document, at least the given bound; ``n_changed`` counts slot values that differ. Windows
    with more than three slots match by their values. As changed values hide them, the share is
    also taken without them, and the largest counts. Null texts, and items of fewer than
    ``size`` words, match nothing; rows without an id are left out.
    """
    spark = docs.sparkSession

    def count(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        slots = (_windows(batch, batch.schema.names[0], size)[0] % np.uint64(FILTER_BITS)).astype(np.int64)
        raise_slots(counters, slots, np.full(len(slots), 2))

    known = spark.sparkContext.broadcast(repeated_slots(benchmark, item_text, FILTER_BITS, count))

    def found(batches):
        for batch in sliced(batches, "_text"):
            hashes, row, place, slots, level = _windows(batch, "_text", size)
            hit = np.flatnonzero(is_set(known.value, (hashes % np.uint64(FILTER_BITS)).astype(np.int64)))
            values = pa.ListArray.from_arrays(pa.array(np.arange(0, len(hit) * size + 1, size, dtype=np.int32)), pa.array(slots[hit].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("_id").take(pa.array(row[hit])), pa.array(hashes[hit].view(np.int64)), pa.array(place[hit].astype(np.int64)), values, pa.array(level[hit].astype(np.int32))], names=["_id", "_h", "_place", "_values", "_level"])

    def table(df: DataFrame, key: str, column: str) -> DataFrame:
        kind = df.schema[key].dataType.simpleString()
        rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_id"), F.col(column).alias("_text"))
        return rows.mapInArrow(found, f"_id {kind}, _h long, _place long, _values array<long>, _level int")

    items = table(benchmark, item, item_text).select(F.col("_id").alias("_item"), "_h", F.col("_place").alias("_at"), F.col("_values").alias("_old"), "_level")
    sizes = items.groupBy("_item").agg(F.collect_set(F.struct("_at", "_level")).alias("_windows"))
    # A few inserted or lost words shift the rest of a passage, so places are compared in overlapping bands.
    shift = F.col("_place") - F.col("_at")
    bands = F.array(F.floor(shift / 32) * 2, F.floor((shift + 16) / 32) * 2 + 1)
    pairs = F.filter(F.zip_with("_old", "_values", lambda a, b: F.struct(a.alias("old"), b.alias("new"))), lambda x: x["old"] != 0)
    matched = table(docs, id, text).drop("_level").join(items, "_h").select("_id", "_item", "_at", "_level", pairs.alias("_pairs"), F.explode(bands).alias("_band"))
    passages = matched.groupBy("_id", "_item", "_band").agg(F.collect_set(F.struct("_at", "_level")).alias("_hits"), F.array_distinct(F.flatten(F.collect_set("_pairs"))).alias("_pairs"))
    consistent = F.size(F.array_distinct(F.col("_pairs.old"))) >= coverage * F.size("_pairs")

    def up_to(places: str, level: int):
        return F.size(F.filter(places, lambda x: x["_level"] <= level))

    share = F.greatest(*(F.try_divide(up_to("_hits", k), up_to("_windows", k)) for k in range(3)))
    judged = passages.join(sizes, "_item").withColumn("coverage", share).where((F.col("coverage") >= coverage) & consistent)
    best = judged.groupBy("_id", "_item").agg(F.max(F.struct("coverage", F.size(F.filter("_pairs", lambda x: x["old"] != x["new"])).alias("n_changed"))).alias("_best"))
    return best.select(F.col("_id").alias(id), F.col("_item").alias(item), "_best.coverage", "_best.n_changed")


def leaked_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, verbatim or with other numbers, names or units."""
    return find_benchmark_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
