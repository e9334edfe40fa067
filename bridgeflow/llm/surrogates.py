"""Personal data in texts, replaced by surrogates of the same kind and format.

E-mail and IP addresses, phone and card numbers, and names after a title are
found by one pattern. A surrogate depends on a secret key and the entity alone,
so the same entity reads the same in every document, and nobody without the key
can tell which it was. Letters become letters of the same script and case, digits
digits; names keep the title's gender.

All surrogates of a corpus are checked together: two entities never share one,
and none is an entity that occurs itself. Everything is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.sources.tables import Scratch

_MALE = "Mr|Sir|Herr|Monsieur|Señor|Господин"
_FEMALE = "Mrs|Ms|Miss|Madam|Frau|Madame|Señora|Госпожа"
_WORD = r"\p{Lu}[\p{L}'’-]*+"
#: What counts as personal data, by kind; the first kind that fits at a place is taken.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9][\w.%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "card": r"(?<![\w.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}(?!\w)",
    "name": rf"(?<!\p{{L}})(?:{_MALE}|{_FEMALE})\.? {_WORD}(?: {_WORD})?",
}
#: Most places in a text are inside a word or can't begin any kind; they are passed over first.
PERSONAL = rf"(?<!\w)(?=[\p{{Lu}}\w+(])(?:{'|'.join(PATTERNS.values())})"
#: Attempts in which a surrogate is as long as its entity; many are needed only where few free ones are left.
SAME_LENGTH = 4
#: Given names by gender and script.
GIVEN_NAMES = {
    ("m", "latin"): "Adam Bruno David Emil Felix Hugo Ivan Jonas Karl Leo Martin Noel Oscar Paul Robert Simon Thomas Victor".split(),
    ("f", "latin"): "Anna Bella Clara Diana Emma Flora Greta Helen Ida Julia Laura Maria Nina Olga Paula Rosa Sofia Vera".split(),
    ("m", "cyrillic"): "Андрей Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Фёдор".split(),
    ("f", "cyrillic"): "Анна Вера Галина Дарья Елена Жанна Зоя Ирина Кира Лидия Мария Нина Ольга Полина Софья Юлия".split(),
}


def replace_personal_data(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``documents`` with surrogates in ``text_column``, and the new column ``n_replaced`` (before: any of that name is lost).

    Every row gives one. Texts without personal data, empty ones and nulls stay
    as they are, with 0 replaced.
    """
    scratch = Scratch(documents.sparkSession, "surrogates")
    text = F.col(text_column)
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    columns = [c for c in documents.columns if c != "n_replaced"]
    plain = documents.where(text.isNull() | ~text.rlike(PERSONAL)).select(*columns, F.lit(0).alias("n_replaced"))
    # Finding entities costs most, so the rows that have any are stored together with them.
    personal = scratch.store(documents.where(text.rlike(PERSONAL)).select(*columns, found.alias("n_replaced")), "personal")

    # Rows with the same entities in the same order need one list of surrogates.
    lists = scratch.store(personal.select(F.col("n_replaced").alias("entities")).distinct(), "lists")
    each = lists.select(F.sha2(F.to_json("entities"), 256).alias("list"), F.posexplode("entities").alias("at", "entity"))
    # An address is the same whatever its case.
    each = each.withColumn("entity", F.when(F.col("entity").contains("@"), F.lower("entity")).otherwise(F.col("entity")))
    mapping = entity_surrogates(each.select("entity"), key, scratch)
    written = each.join(mapping, "entity").groupBy("list").agg(F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("written"))
    joined = personal.withColumn("n_replaced", F.struct(F.sha2(F.to_json("n_replaced"), 256).alias("list")))
    joined = joined.join(written, F.col("n_replaced.list") == written["list"])
    gaps = F.split(text, PERSONAL, -1)
    parts = F.zip_with(gaps, F.col("written.surrogate"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    changed = joined.withColumn(text_column, F.array_join(parts, ""))
    return plain.unionByName(changed.select(*columns, F.size("written").alias("n_replaced")))


def entity_surrogates(entities: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """One surrogate for each distinct entity: (entity, surrogate), no two alike and none an entity itself."""
    every = scratch.store(entities.select("entity").distinct(), "entities")
    taken = every.select(F.col("entity").alias("used"))
    settled, waiting, attempt = None, every, 0
    while settled is None or not waiting.isEmpty():
        tried = waiting.withColumn("surrogate", surrogate(F.col("entity"), F.lit(key), attempt))
        first = Window.partitionBy("surrogate").orderBy("entity")
        tried = tried.withColumn("rank", F.row_number().over(first)).join(taken, F.col("surrogate") == F.col("used"), "left")
        tried = scratch.store(tried.withColumn("free", (F.col("rank") == 1) & F.col("used").isNull()), f"attempt_{attempt}")
        good = tried.where("free").select("entity", "surrogate")
        settled = good if settled is None else settled.unionByName(good)
        taken = taken.unionByName(good.select(F.col("surrogate").alias("used")))
        waiting, attempt = tried.where("NOT free").select("entity"), attempt + 1
    return settled


def surrogate(entity: Column, key: Column, attempt: int) -> Column:
    """Another entity of the same kind, script and format, drawn by a keyed hash.

    Later attempts draw from more: names get longer by a syllable each, and after
    ``SAME_LENGTH`` attempts addresses by a letter; IP addresses then come from the
    reserved block 240.0.0.0/4, and numbers change their first digits too.
    """
    crowded = max(0, attempt + 1 - SAME_LENGTH)
    digest = F.sha2(F.concat_ws("\u0001", key, entity, F.lit(str(attempt))), 256)
    byte = lambda place: F.conv(F.substring(digest, place, 2), 16, 10).cast("int")

    def redrawn(value: Column, first: int = 0) -> Column:
        """Letters and digits from place ``first`` on, each drawn anew within its own group."""

        def draw(c: Column, i: Column) -> Column:
            n = F.conv(F.substr(digest, F.pmod(i * 2, F.lit(62)) + 1, F.lit(3)), 16, 10).cast("int")
            pick = lambda letters: F.substr(F.lit(letters), F.pmod(n, F.lit(len(letters))) + 1, F.lit(1))
            drawn = F.when(c.rlike("[0-9]"), pick("0123456789")).when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz"))
            drawn = drawn.when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            return F.when(i < first, c).otherwise(F.coalesce(drawn, c))

        return F.array_join(F.transform(F.split(value, ""), draw), "")

    longer = F.translate(F.substring(digest, 1, crowded), "0123456789", "ghijklmnop")
    email = F.concat(longer, redrawn(F.regexp_extract(entity, r"^(.*)\.", 1)), F.regexp_extract(entity, r"(\.[^.]*)$", 1))
    block = (F.lit(240) + F.pmod(byte(7), F.lit(16))).cast("string") if crowded else F.lit("10")
    ip = F.concat_ws(".", block, *(byte(place).cast("string") for place in (1, 3, 5)))
    return (
        F.when(entity.contains("@"), email)
        .when(entity.rlike(f"^(?:{PATTERNS['ip']})$"), ip)
        .when(entity.rlike(r"^\p{L}"), _name(entity, byte, 4 + attempt))
        .otherwise(redrawn(entity, 0 if crowded else 2))
    )


def _name(entity: Column, byte, syllables: int) -> Column:
    title = F.regexp_extract(entity, r"^(\p{L}+\.? )", 1)
    female, cyrillic = entity.rlike(rf"^(?:{_FEMALE})\b"), entity.rlike(r" \p{IsCyrillic}")
    pick = lambda names, place: F.element_at(F.array(*map(F.lit, names)), F.pmod(byte(place), F.lit(len(names))) + 1)
    gendered = lambda script: F.when(female, pick(GIVEN_NAMES["f", script], 1)).otherwise(pick(GIVEN_NAMES["m", script], 1))
    places = range(3, min(3 + 2 * syllables, 64), 2)
    latin = F.initcap(F.concat(*(pick("ba de fi go ku la mo ne ri so ta vu wen zor hal min".split(), p) for p in places)))
    russian = F.initcap(F.concat(*(pick("ба де ви го ку ла мо не ри со та ву".split(), p) for p in places)))
    given, family = F.when(cyrillic, gendered("cyrillic")).otherwise(gendered("latin")), F.when(cyrillic, russian).otherwise(latin)
    return F.concat(title, F.when(entity.rlike(r"^\p{L}+\.? \S+ "), F.concat(given, F.lit(" "), family)).otherwise(family))
