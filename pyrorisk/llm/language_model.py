"""Hierarchical Pitman-Yor language model, sampled as restaurants of customers and tables.

The context of a word is the word before it. Each context seen in training has a
restaurant, and all share one parent, whose own parent is uniform over the vocabulary.
Every table of a context restaurant is a customer of the parent. Each sweep seats the
customers of all (word, context) pairs anew, given the totals of the sweep before. These
are rows of a table, joined by word and by context, so no list grows with the vocabulary.
A pair seen once always has one table and only enters the totals. Predictive
probabilities come from averages over sweeps.

Texts are scored in blocks: a block asks for each of its different words and pairs
once, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrorisk.llm.arrow_text import row_slices, text_bytes, word_hashes
from pyrorisk.operators.components import staged

CONCENTRATION = 1.0
BURN_IN = 2
SWEEPS = 4
SEED = 17

BLOCK_TOKENS = 2_000_000
#: Bits for the number of a word or pair in its block; those above number the block.
PLACE_BITS = 28
ROWS_PER_BATCH = 100_000
SLICE_BYTES = 2 << 20
END = np.uint64(0x2545F4914F6CDD1D)
#: The context of the first word of a text.
START = np.uint64(0x9FB21C651E98DF25)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from the training set: one in seven, by its id; never without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens and the number of tokens of each text: its words, then one end."""
    data, offsets = text_bytes(texts)
    words, starts, _ = word_hashes(data, offsets)
    counts = np.bincount(np.searchsorted(offsets, starts, "right") - 1, minlength=len(texts))
    return np.insert(words, np.cumsum(counts), END), counts + 1


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Documents as lists of (word, context) pairs, and the pairs, in blocks of up to BLOCK_TOKENS tokens.

    Rows with a ``row`` are documents: ``places`` holds the numbers of their pairs in the
    block, sorted and as differences. The one other row of a block holds its
    ``vocabulary``, and the words and contexts of its pairs as places there, with their
    training counts.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["block", "row", "doc_id", "held_out", "places", "vocabulary", "words", "contexts", "counts"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []
        n_blocks = 0

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal n_blocks
            tokens, sizes = (np.concatenate([h[k] for h in held]) for k in (1, 2))
            rows = pa.Table.from_batches([h[0] for h in held]).combine_chunks().to_batches()[0]
            name = (rows.column("block")[0].as_py() << 12) + n_blocks
            n_blocks += 1
            trains = np.repeat(~rows.column("held_out").to_numpy(zero_copy_only=False), sizes)
            vocabulary, word = np.unique(tokens, return_inverse=True)
            ends = np.cumsum(sizes)
            context = np.append(0, word[:-1])
            context[ends - sizes] = len(vocabulary)
            _, first, place = np.unique(word * (len(vocabulary) + 1) + context, return_index=True, return_inverse=True)
            # Numbered by first use, so that the new pairs of a document follow each other.
            order = np.argsort(first)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            place, first = rank[place], first[order]
            counts = np.bincount(place[trains], minlength=len(first))
            lists = [np.diff(np.sort(place[end - size:end]), prepend=0).astype("<u4").tobytes() for end, size in zip(ends, sizes)]
            n = rows.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * n, pa.int64()), pa.array(range(n), pa.int64()), rows.column("doc_id"), rows.column("held_out"),
                 pa.array(lists, pa.binary()), *[pa.nulls(n, pa.binary())] * 4], names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.nulls(1, pa.int64()), pa.nulls(1, rows.column("doc_id").type), pa.nulls(1, pa.bool_()), pa.nulls(1, pa.binary()),
                 pa.array([np.append(vocabulary, START).astype("<u8").tobytes()]),
                 *[pa.array([v.astype("<u4").tobytes()]) for v in (word[first], context[first], counts)]], names)

        n_tokens = 0
        for batch in batches:
            texts = batch.column("text")
            for start, end in row_slices(texts, SLICE_BYTES):
                tokens, sizes = tokenise(texts.slice(start, end - start))
                held.append((batch.select(["block", "doc_id", "held_out"]).slice(start, end - start), tokens, sizes))
                n_tokens += len(tokens)
                if n_tokens >= BLOCK_TOKENS:
                    yield from block()
                    held, n_tokens = [], 0
        if held:
            yield from block()

    picked = docs.select("doc_id", "text", held_out().alias("held_out"), F.spark_partition_id().cast("long").alias("block"))
    return picked.mapInArrow(encoded, f"block bigint, row bigint, doc_id {id_type}, held_out boolean, places binary, "
                                      "vocabulary binary, words binary, contexts binary, counts binary")


def _listed(blocks: DataFrame, pairs: bool) -> DataFrame:
    """The pairs (slot, word, context, n) of all blocks, or their vocabularies (slot, word)."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                name, vocabulary, *lists = (column[i].as_py() for column in batch.columns)
                columns = {"word": np.frombuffer(vocabulary, "<i8")}
                if pairs:
                    word, context, n = (np.frombuffer(v, "<u4") for v in lists)
                    columns = {"word": columns["word"][word], "context": columns["word"][context], "n": n.astype(np.int64)}
                columns = {"slot": (name << PLACE_BITS) + np.arange(len(columns["word"]))} | columns
                yield from pa.table(columns).to_batches(ROWS_PER_BATCH)

    return (blocks.filter("row is null").select("block", "vocabulary", *["words", "contexts", "counts"][:3 * pairs])
            .mapInArrow(listed, "slot bigint, word bigint" + ", context bigint, n bigint" * pairs))


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of a word take, where ``new_table`` is the weight of opening one.

    Customers are seated one by one at first, then in steps of an eighth of those seated.
    """
    tables, seated = np.minimum(customers, 1), np.minimum(customers, 1)
    waiting = np.flatnonzero(seated < customers)
    while len(waiting):
        now, weight = seated[waiting], new_table[waiting]
        step = np.minimum(customers[waiting] - now, np.maximum(now // 8, 1))
        tables[waiting] += rng.binomial(step, weight / (weight + now - discount * tables[waiting]))
        seated[waiting] += step
        waiting = waiting[seated[waiting] < customers[waiting]]
    return tables


def _seated(rows: DataFrame, customers: str, weight: str, tables: str, discount: float, sweep: int) -> DataFrame:
    """``rows`` with the column ``tables`` set to the tables that its customers take."""
    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                seed = [SEED, sweep, *(abs(v.as_py()) for v in (batch.column(0)[0], batch.column(1)[0]))]
                found = seat(batch.column(customers).to_numpy(), batch.column(weight).to_numpy(), discount, np.random.default_rng(seed))
                at = batch.schema.get_field_index(tables)
                yield batch.set_column(at, tables, pa.array(found.astype(np.int64)))

    return rows.mapInArrow(drawn, rows.schema)


def _by_token(pairs: DataFrame, of_word: dict[str, Column], of_context: dict[str, Column]) -> DataFrame:
    """Sums over ``pairs`` for each token, as a word and as a context."""
    nothing = F.lit(0).cast("long")
    both = [F.struct(F.col(key).alias("token"), *[mine.get(c, nothing).cast("long").alias(c) for c in of_word | of_context])
            for key, mine in (("word", of_word), ("context", of_context))]
    sides = pairs.select(F.explode(F.array(*both)).alias("_e")).select("_e.*")
    return sides.groupBy("token").agg(*[F.sum(c).alias(c) for c in of_word | of_context])


@dataclass
class Model:
    """``pairs`` (word, context, own) and ``tokens`` (token, n, parent, share, back_off), with what holds for unknown words.

    A word's probability is share * own + back_off * parent: ``share`` and ``back_off``
    belong to its context, ``parent`` to the word.
    """

    pairs: DataFrame
    tokens: DataFrame
    n_tokens: int
    n_words: int
    unknown: float


def train(entries: DataFrame) -> Model:
    """A model of ``entries`` (word, context, n)."""
    pairs = staged(entries.filter("n > 0").groupBy("word", "context").agg(F.sum("n").alias("n")), "pairs")
    once, twice = pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)
    # At first every pair has one table, and every word one in the parent restaurant.
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    tokens = staged(_by_token(pairs, {"n": F.col("n"), "guests": one}, {"customers": F.col("n"), "tables": one})
                    .withColumns({"least_guests": F.col("guests"), "least_tables": F.col("tables"), "root": F.least("guests", one),
                                  "sum_guests": zero, "sum_tables": zero, "sum_root": zero}), "tokens")
    seated = pairs.filter("n > 1").withColumns({"seats": one, "sum_seats": zero})

    def totals(guests: str, root: str) -> tuple[int, int, int, int]:
        return tuple(v or 0 for v in tokens.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.sum(guests), F.sum(root)).first())

    def parent(guests: Column, root: Column, uniform: float, n_guests: float) -> Column:
        return (guests - discount * root + uniform) / (CONCENTRATION + n_guests)

    for sweep in range(BURN_IN + SWEEPS):
        _, n_words, n_guests, n_root = totals("guests", "root")
        uniform = (CONCENTRATION + discount * n_root) / (n_words + 1)
        words = tokens.filter("n > 0").select(F.col("token").alias("word"), parent(F.col("guests"), F.col("root"), uniform, n_guests).alias("_parent"))
        contexts = tokens.filter("customers > 0").select(F.col("token").alias("context"), (CONCENTRATION + discount * F.col("tables")).alias("_opens"))
        asked = (seated.join(words, "word").join(contexts, "context")
                 .select("word", "context", "n", "seats", "sum_seats", (F.col("_parent") * F.col("_opens")).alias("_weight")))
        counted = int(sweep >= BURN_IN)
        seated = staged(_seated(asked, "n", "_weight", "seats", discount, sweep).drop("_weight")
                        .withColumn("sum_seats", F.col("sum_seats") + counted * F.col("seats")), "seated")
        more = _by_token(seated, {"_guests": F.col("seats") - 1}, {"_tables": F.col("seats") - 1})
        moved = tokens.join(more, "token", "left").withColumns({
            "guests": F.col("least_guests") + F.coalesce("_guests", zero), "tables": F.col("least_tables") + F.coalesce("_tables", zero),
            "_weight": F.lit(uniform)}).drop("_guests", "_tables")
        tokens = staged(_seated(moved, "guests", "_weight", "root", discount, sweep).drop("_weight").withColumns(
            {f"sum_{c}": F.col(f"sum_{c}") + counted * F.col(c) for c in ("guests", "tables", "root")}), "tokens")

    n_tokens, n_words, n_guests, n_root = totals("sum_guests", "sum_root")
    n_guests, n_root = n_guests / SWEEPS, n_root / SWEEPS
    uniform = (CONCENTRATION + discount * n_root) / (n_words + 1)
    unknown = uniform / (CONCENTRATION + n_guests)
    share = 1 / (CONCENTRATION + F.col("customers"))
    own = pairs.filter("n = 1").select("word", "context", F.lit(1 - discount).alias("own")).union(
        seated.select("word", "context", F.col("n") - discount / SWEEPS * F.col("sum_seats")))
    return Model(own, tokens.select(
        "token", "n", parent(F.col("sum_guests") / SWEEPS, F.col("sum_root") / SWEEPS, uniform, n_guests).alias("parent"),
        share.alias("share"), ((CONCENTRATION + discount / SWEEPS * F.col("sum_tables")) * share).alias("back_off")),
        n_tokens, n_words, unknown)


def _packed(answers: DataFrame, names: list[str]) -> DataFrame:
    """``answers`` (slot and values) as rows of a block: ``at`` and the values, each as bytes."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot, *values = (column.to_numpy() for column in batch.columns)
            order = np.argsort(slot)
            blocks, starts = np.unique(slot[order] >> PLACE_BITS, return_index=True)
            parts = np.split(order, starts[1:]) if len(order) else []
            columns = {"at": (slot & ((1 << PLACE_BITS) - 1)).astype("<u4")} | {k: v.astype("<f8") for k, v in zip(names, values)}
            yield pa.RecordBatch.from_pydict({"block": blocks} | {
                k: pa.array([v[part].tobytes() for part in parts], pa.binary()) for k, v in columns.items()})

    return answers.select("slot", *names).mapInArrow(packed, "block bigint, at binary" + "".join(f", {k} binary" for k in names))


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs`` (doc_id, text).

    ``score`` is the model's log10 probability of the text, ``base_score`` that of a
    unigram model with one added to each count; n_known counts tokens of the training
    rows' vocabulary. An unknown word is scored as the one further word of the
    vocabulary. A null text is its end alone; repeated rows each count.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = staged(encode_blocks(docs), "blocks")
    entries = _listed(blocks, pairs=True)
    model = train(entries)
    n_tokens, n_words, unknown = model.n_tokens, model.n_words, model.unknown
    of_words = _packed(_listed(blocks, pairs=False).join(model.tokens.withColumnRenamed("token", "word"), "word"),
                       ["n", "parent", "share", "back_off"])
    of_pairs = _packed(entries.drop("n").join(model.pairs, ["word", "context"]), ["own"])
    names = ["block", "row", "doc_id", "held_out", "places", "vocabulary", "words", "contexts", "at", "n", "parent", "share", "back_off", "own"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, counts, logs, base = None, [], np.zeros(0), np.zeros(0), np.zeros(0)

        def prepare() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Training count of the word, log probability and unigram log probability of each pair of the block."""
            whole = next(row for row in held if row["words"] is not None)
            word, context = (np.frombuffer(whole[k], "<u4") for k in ("words", "contexts"))
            size = len(whole["vocabulary"]) // 8
            found = {"n": np.zeros(size), "parent": np.full(size, unknown), "share": np.ones(size), "back_off": np.ones(size), "own": np.zeros(len(word))}
            for row in held:
                for k in found:
                    if row[k] is not None:
                        found[k][np.frombuffer(row["at"], "<u4")] = np.frombuffer(row[k], "<f8")
            chance = found["own"] * found["share"][context] + found["back_off"][context] * found["parent"][word]
            n = found["n"][word]
            return n, np.log10(chance), np.log10((n + 1) / (n_tokens + n_words + 1))

        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i].as_py() for k in names}
                if row["block"] != now:
                    now, held = row["block"], []
                if row["row"] is None:
                    held.append(row)
                    continue
                if held:
                    counts, logs, base = prepare()
                    held = []
                at = np.cumsum(np.frombuffer(row["places"], "<u4"), dtype=np.int64)
                out.append((i, len(at), int((counts[at] > 0).sum()), float(base[at].sum()), float(logs[at].sum())))
            if out:
                at, *values = zip(*out)
                chosen = batch.select(["doc_id", "held_out"]).take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*chosen.columns, *map(pa.array, values)],
                                                 ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    together = (blocks.drop("counts").unionByName(of_words, allowMissingColumns=True).unionByName(of_pairs, allowMissingColumns=True)
                .select(*names).repartition("block").sortWithinPartitions("block", F.asc_nulls_first("row")))
    return (together.mapInArrow(scored, f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score"))
