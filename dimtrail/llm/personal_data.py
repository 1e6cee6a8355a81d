"""Find and remove personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. A word can
disclose them as well: where a name always comes with the same address, the name is as
good as the address. How much a word reveals of an entity is their pointwise mutual
information over the corpus, against the information of the entity itself. Words over the
threshold are removed from the documents that hold the entity.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail.llm.components import components
from dimtrail.llm.tables import stored

#: Java patterns. Possessive quantifiers and the look-behinds keep them linear in the text
#: and don't change what matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word discloses an entity when it carries this share of the entity's information ...
DISCLOSURE = 0.9
#: ... and stands with it in this many different texts. Copies and near copies are one text.
LEAST_TEXTS = 3
#: Texts are near copies when more than half of these many shingles of five words agree.
SKETCH = 32

_SPANS = "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"


def _spans(kind: str, rank: int, pattern: Column) -> Column:
    """Every match in `text`: the pieces between the matches give their positions."""
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    pieces = F.split("text", pattern, -1)
    step = lambda done, x: F.struct(
        (done["at"] + F.length(x["piece"]) + F.length(x["found"])).alias("at"),
        F.array_append(
            done["spans"],
            F.struct(
                (done["at"] + F.length(x["piece"])).alias("start"), F.lit(rank).alias("rank"),
                (done["at"] + F.length(x["piece"]) + F.length(x["found"])).alias("end"), F.lit(kind).alias("kind"), x["found"].alias("value"),
            ),
        ).cast(_SPANS).alias("spans"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    pairs = F.arrays_zip(found.alias("found"), F.slice(pieces, F.lit(1), F.size(found)).alias("piece"))
    return F.when(F.regexp_like("text", pattern), F.aggregate(pairs, start, step, lambda done: done["spans"])).otherwise(F.array().cast(_SPANS))


def _is_valid(span: Column) -> Column:
    """Numbers must fit their kind: address parts up to 255, card numbers with their check digit."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    count = F.length(digits)
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    luhn = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0
    small = F.forall(F.split(span["value"], r"\."), lambda part: F.regexp_like(part, F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    return (
        F.when(span["kind"] == "ip", small)
        .when(span["kind"] == "card", F.when(count.between(14, 19), luhn).otherwise(False))
        .when(span["kind"] == "phone", count.between(10, 15))
        .otherwise(True)
    )


def with_entities(documents: DataFrame) -> DataFrame:
    """`documents` with the column `entities`: valid matches of all patterns by start, then kind."""
    found = [_spans(kind, rank, F.lit(pattern)) for rank, (kind, pattern) in enumerate(PATTERNS.items())]
    return documents.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("entities", F.array_sort(F.filter(F.concat(*found), _is_valid)))


def _words(text: Column) -> Column:
    """The distinct words of two or more letters outside of e-mail addresses."""
    outside = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.filter(F.array_distinct(F.split(F.lower(outside), r"[^\p{L}]+")), lambda word: F.length(word) > 1)


def _families(texts: DataFrame) -> DataFrame:
    """(copy, family) for each of texts(copy, text): near copies have one family."""
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\S)(?=(\S++(?:\s++\S++){4}))"), F.lit(1))
    hashes = F.array_sort(F.array_distinct(F.transform(found, lambda shingle: F.xxhash64(shingle))))
    sketches = stored(texts.select("copy", F.slice(hashes, 1, SKETCH).alias("sketch")), "text_sketches")
    shingles = sketches.select("copy", F.size("sketch").alias("size"), F.explode("sketch").alias("shingle"))
    heads = shingles.groupBy("shingle").agg(F.min("copy").alias("head"))
    shared = shingles.join(heads, "shingle").where("copy != head").groupBy("copy", "head", "size").agg(F.count("*").alias("shared"))
    near = components(shared.where("2 * shared > size").select(F.col("copy").alias("a"), F.col("head").alias("b")), finish_in_python=False)
    return sketches.select("copy").join(near.withColumnRenamed("id", "copy"), "copy", "left").select("copy", F.coalesce("component", "copy").alias("family"))


def disclosing_words(documents: DataFrame) -> DataFrame:
    """(doc_id, words): for documents with entities, the words there that disclose one.

    Words and entities count as together wherever they stand in a text. All counts are of
    different texts, so that copies neither make a word telling nor hide that it is. Where
    an entity is common, words must be with it more often than chance would have it.
    """
    names = F.array_distinct(F.transform("entities", lambda e: F.concat_ws(":", e["kind"], F.lower(e["value"]))))
    holders = with_entities(documents.select("doc_id", "text")).where(F.size("entities") > 0)
    holders = stored(holders.select("doc_id", "text", F.xxhash64("text").alias("copy"), names.alias("names")), "entity_holders")
    held = holders.select("copy", F.explode("names").alias("entity")).distinct()
    held = stored(held.join(held.groupBy("entity").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS), "entity").select("copy", "entity"), "repeated_entities")
    texts = holders.join(held.select("copy").distinct(), "copy", "left_semi").groupBy("copy").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    texts = stored(texts, "entity_texts")
    families = stored(_families(texts), "text_families")
    held = held.join(families, "copy")
    own = stored(texts.join(families, "copy").select("copy", "family", "copies", F.explode(_words(F.col("text"))).alias("word")), "entity_words")

    # Of the whole corpus, what is counted once for each family here is taken out first.
    copies = texts.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("copies")).crossJoin(families.agg(F.count_distinct("family").alias("families")))
    total = documents.agg(F.count("*").alias("total")).crossJoin(copies).select((F.col("total") - F.col("copies") + F.col("families")).alias("total"))  # one row
    everywhere = documents.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    here = own.groupBy("word", "family").agg(F.sum("copies").alias("copies")).groupBy("word").agg(F.count("*").alias("families"), F.sum("copies").alias("copies"))
    words = here.where(F.col("families") >= LEAST_TEXTS).join(everywhere, "word").crossJoin(F.broadcast(total))
    words = words.withColumn("with_word", F.col("n") - F.col("copies") + F.col("families"))
    # No entity can reach its share with a word that is more frequent elsewhere than this.
    words = words.where(F.col("with_word") <= 1.001 * F.col("families") * F.pow(F.col("total") / LEAST_TEXTS, F.lit(1 - DISCLOSURE)))
    words = stored(words.select("word", "with_word", "total"), "rare_words")

    pairs = stored(own.select("copy", "word").join(words.select("word"), "word").join(held, "copy"), "words_with_entities")
    together = pairs.select("entity", "word", "family").distinct().groupBy("entity", "word").agg(F.count("*").alias("together")).where(F.col("together") >= LEAST_TEXTS)
    sizes = held.select("entity", "family").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    known = together.join(words, "word").join(sizes, "entity")
    information = F.log(F.col("total") / F.col("with_entity"))
    mutual = F.log(F.col("together") * F.col("total") / (F.col("with_word") * F.col("with_entity")))
    telling = known.where((mutual >= DISCLOSURE * information) & (F.col("together") * information >= F.log("total"))).select("entity", "word")
    told = pairs.join(telling, ["entity", "word"], "left_semi").groupBy("copy").agg(F.sort_array(F.collect_set("word")).alias("words"))
    return holders.select("doc_id", "copy").distinct().join(told, "copy").select("doc_id", "words")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """`documents` with `entities` and `spans`, arrays of (start, rank, end, kind, value).

    Positions count characters, the end is exclusive. `spans` are the entities and the words
    that disclose them (kind `term`), by start. NULL text becomes empty and has no spans;
    repeated rows, other columns and very long texts pass through whole.
    """
    documents = documents.drop("entities", "spans")
    told = with_entities(documents.join(disclosing_words(documents).withColumnRenamed("words", "__words"), "doc_id", "left"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("__words", "|"), F.lit(r")(?!\p{L})"))
    terms = F.when(F.col("__words").isNotNull(), _spans("term", len(PATTERNS), pattern)).otherwise(F.array().cast(_SPANS))
    return told.withColumn("spans", F.array_sort(F.concat("entities", terms))).select(*documents.columns, "entities", "spans")


def redact(found: DataFrame) -> DataFrame:
    """Put [EMAIL], [IP], [CARD], [PHONE] or [TERM] in the place of the spans of `text`."""
    step = lambda done, s: F.when(
        s["start"] >= done["at"],
        F.struct(s["end"].alias("at"), F.concat(done["text"], F.col("text").substr(done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("text")),
    ).otherwise(F.struct(F.greatest(s["end"], done["at"]).alias("at"), done["text"].alias("text")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    text = F.aggregate("spans", start, step, lambda done: F.concat(done["text"], F.col("text").substr(done["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("spans") > 0, text).otherwise(F.col("text"))).drop("entities", "spans")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many entities of each kind, and where they and disclosing words are."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"size(filter(entities, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed("entities"), 256).alias("base_sha256"), listed("spans").alias("spans"))
