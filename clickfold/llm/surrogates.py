"""Replace personal data by surrogates.

Every address, number, key or name that a text reveals gives way to another of
the same type, format, script and gender. Surrogates come from a keyed hash, so
one entity has one surrogate in all texts, however it is written. A check over
all entities keeps two of them from sharing a surrogate, and keeps a surrogate
from being someone's real data.

People are found by their titles. Given and family names count separately, and
once a text has named someone, it is searched for every mention of these names,
with or without title. A name that is also a common word is replaced there too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.session import cut_lineage

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
FEMALE = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа)"
MALE = r"(?:Mr|Herr|Monsieur|Señor|Sr|Господин)"
#: What each type looks like. Earlier types win where two fit.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "ip": rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)",
    "card": r"(?<![\w-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?![\w-])",
    "phone": r"(?<![\w+(-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3}[ .-]?\d{4}(?![\w-])|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    "key": r"(?<!\w)AKIA[A-Z\d]{16}(?!\w)",
    "secret": r"(?<!\w)(?=[a-f]*\d)[\da-f]{16,128}(?!\w)",
}
ANY = "|".join(PATTERNS.values())
# A possessive s is not part of a name, but O'Neill and Smith-Jones are single names.
NAME = r"(?=..)\p{Lu}\p{L}*+(?:['-]\p{L}{2,})*+"
PERSON = rf"(?<![\p{{L}}\p{{N}}])(?:{FEMALE}|{MALE})\.? {NAME}(?: {NAME})?"
# Texts without any of these hold no personal data; they are cheap to look for.
CLUE = rf"@|\d{{3}}|\+\d|[A-Z]{{2}}\d\d|\d\.\d{{1,3}}\.|[\da-f]{{16}}|AKIA|(?:{FEMALE}|{MALE})\.? \p{{Lu}}"
#: Given names and syllables of family names that replace a person's, by script.
GIVEN = {
    ("latin", "f"): ["Alma", "Carla", "Edith", "Greta", "Ines", "Laura", "Nora", "Vera"],
    ("latin", "m"): ["Anton", "Bruno", "Emil", "Hugo", "Karl", "Oscar", "Paul", "Victor"],
    ("cyrillic", "f"): ["Алла", "Вера", "Дарья", "Зоя", "Инна", "Лидия", "Нина", "Юлия"],
    ("cyrillic", "m"): ["Антон", "Борис", "Глеб", "Егор", "Иван", "Олег", "Павел", "Юрий"],
}
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ha", "ke", "li", "mo", "na", "pe", "ri", "so", "ta", "ve", "wi", "zu"],
    "cyrillic": ["ба", "де", "фи", "го", "ха", "ке", "ли", "мо", "на", "пе", "ри", "со", "та", "ве", "ви", "зу"],
}


def names_in(people: Column) -> Column:
    """Every given and family name of people written with their titles."""
    return F.array_distinct(F.flatten(F.transform(people, lambda p: F.slice(F.split(p, " "), 2, 2))))


def pattern_for(text: Column) -> Column:
    """What to replace in a text: all types of data, and the names of the people it mentions."""
    names = names_in(F.regexp_extract_all(text, F.lit(f"({PERSON})"), F.lit(1)))
    # In falling order a double name comes before its first half.
    listed = F.array_join(F.sort_array(names, asc=False), "|")
    return F.when(F.size(names) > 0, F.concat(F.lit(rf"{ANY}|(?<![\p{{L}}\p{{N}}])(?:"), listed, F.lit(r")(?![\p{L}\p{N}])"))).otherwise(F.lit(ANY))


def type_of(entity: Column, people: Column) -> Column:
    """The first type whose pattern fits the entity as a whole; otherwise the part that it plays in the names of ``people``."""
    words = lambda p: F.split(p, " ")
    families = F.transform(people, lambda p: F.element_at(words(p), -1))
    women = F.transform(F.filter(people, lambda p: p.rlike(f"^{FEMALE}") & (F.size(words(p)) == 3)), lambda p: F.element_at(words(p), 2))
    found = F.when(F.array_contains(families, entity), "family").when(F.array_contains(women, entity), "woman").otherwise("man")
    for kind, pattern in reversed(PATTERNS.items()):
        found = F.when(entity.rlike(f"^(?:{pattern})$"), kind).otherwise(found)
    return found


def canonical(kind: Column, entity: Column) -> Column:
    """One spelling for all ways to write an entity: digits of numbers, without a phone number's country code, and lower case of addresses."""
    digits = F.regexp_replace(entity, r"\D", "")
    return (F.when(kind == "phone", F.right(digits, F.lit(10))).when(kind.isin("card", "ssn"), digits)
            .when(kind == "iban", F.replace(entity, F.lit(" "), F.lit("")))
            .when(kind == "email", F.lower(entity)).otherwise(entity))


def pour(entity: Column, digits: Column) -> Column:
    """The entity with its last digits replaced in order; all else stays, and so does the format.

    Digits in front, such as a country code, stay as well. Where there are more new digits than old ones, the rest follows at the end.
    """
    old = F.regexp_replace(entity, r"\D", "")
    digits = F.concat(F.left(old, F.greatest(F.length(old) - F.length(digits), F.lit(0))), digits)
    step = lambda a, c: F.when(c.rlike(r"^\d$"), F.struct(F.concat(a.out, F.substring(digits, a.at, F.lit(1))).alias("out"), (a.at + 1).alias("at"))
                               ).otherwise(F.struct(F.concat(a.out, c).alias("out"), a.at.alias("at")))
    return F.aggregate(F.split(entity, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), step,
                       lambda a: F.concat(a.out, F.substring(digits, a.at, F.length(digits))))


def luhn_digit(digits: Column) -> Column:
    """The check digit that completes a card number."""
    places = F.transform(F.reverse(F.split(digits, "")), lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2).otherwise(c.cast("int")))
    total = F.aggregate(places, F.lit(0), lambda a, x: a + F.when(x > 9, x - 9).otherwise(x))
    return ((10 - total % 10) % 10).cast("string")


def candidate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """The surrogate that the keyed hash gives an entity at this attempt.

    Later attempts draw from more surrogates, so that any number of entities finds one.
    """
    code = F.sha2(F.concat_ws("|", F.lit(key), kind, entity, F.lit(str(attempt))), 512)
    digits = F.translate(code, "abcdef", "246813")
    letters = F.translate(code, "0123456789abcdef", "bdfghjklmnprstvz")
    nth = lambda i, n: F.conv(F.substring(code, i, 4), 16, 10).cast("int") % n
    alike = lambda text, hexadecimal=False: F.array_join(F.transform(F.split(text, ""), lambda c, i: (
        F.when(c.rlike("^[0-9a-f]$"), F.substring(code, i + 1, F.lit(1))) if hexadecimal
        else F.when(c.rlike("^[a-z]$"), F.substring(letters, i % 128 + 1, F.lit(1)))
        .when(c.rlike("^[A-Z]$"), F.upper(F.substring(letters, i % 128 + 1, F.lit(1))))
        .when(c.rlike(r"^\d$"), F.substring(digits, i % 128 + 1, F.lit(1)))
        .when(c.rlike(r"^\p{L}$"), F.substring(letters, i % 128 + 1, F.lit(1)))).otherwise(c)), "")

    def syllables(script: str, count: int) -> Column:
        part = lambda i: F.element_at(F.array(*map(F.lit, SYLLABLES[script])), nth(i, 16) + 1)
        return F.initcap(F.concat(*[part(5 + 4 * i) for i in range(min(count, 30))]))

    def given(script: str, gender: str) -> Column:
        first = F.element_at(F.array(*map(F.lit, GIVEN[script, gender])), nth(1, 8) + 1)
        return F.concat(first, F.lit("-"), syllables(script, attempt + 1)) if attempt else first

    family = lambda script: syllables(script, 4 + attempt // 2)
    cyrillic = entity.rlike(r"\p{IsCyrillic}")
    card = F.concat(F.left(entity, F.lit(1)), F.substring(digits, 1, 14))
    local = F.concat(F.element_at(F.array(*map(F.lit, "2345")), nth(1, 4) + 1), F.substring(digits, 5, 2))
    return (
        F.when(kind == "email", F.concat(alike(F.substring_index(entity, "@", 1)), F.lit("@mail"), nth(125, 10).cast("string"), F.substring(digits, 100, min(attempt, 20)), F.lit(".example.org")))
        .when(kind == "ip", F.concat_ws(".", F.lit("10") if attempt < 4 else (240 + nth(13, 16)).cast("string"), *[nth(i, 256).cast("string") for i in (1, 5, 9)]))
        .when(kind == "card", F.concat(card, luhn_digit(card)))
        # The country code and a fictional exchange stay; the area and the line change.
        .when((kind == "phone") & F.lit(attempt < 4) & entity.rlike(r"^1?\d{3}555\d{4}$"), F.concat(F.regexp_extract(entity, r"^(1?)\d{10}$", 1), local, F.lit("555"), F.substring(digits, 9, 4)))
        # Short numbers grow where too few of their length are left.
        .when(kind == "phone", F.concat(F.left(entity, F.lit(2)), alike(F.substring(entity, 3, 40)), F.substring(digits, 60, max(0, attempt - 5))))
        .when(kind == "iban", F.concat(F.left(entity, F.lit(2)), alike(F.substring(entity, 3, 40))))
        .when(kind == "key", F.concat(F.lit("AKIA"), alike(F.substring(entity, 5, 16))))
        .when(kind == "secret", alike(entity, True))
        .when(kind == "ssn", F.concat(F.lit("9"), F.substring(digits, 1, 8)) if attempt < 4 else F.substring(digits, 1, 9))
        .when((kind == "woman") & cyrillic, given("cyrillic", "f")).when(kind == "woman", given("latin", "f"))
        .when((kind == "man") & cyrillic, given("cyrillic", "m")).when(kind == "man", given("latin", "m"))
        .when(cyrillic, F.concat(family("cyrillic"), F.when(entity.endswith("а"), "нова").otherwise("нов")))
        .otherwise(F.concat(family("latin"), F.lit("n")))
    )


def choose_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for every distinct (kind, entity), no two alike and none a real entity.

    Where several entities draw one surrogate, the first by name keeps it and
    the others draw again, until none is left.
    """
    real = cut_lineage(entities.select("kind", "entity").distinct())
    settled, pending, attempt = None, real, 0
    while True:
        drawn = pending.withColumn("surrogate", candidate(F.col("kind"), F.col("entity"), key, attempt))
        taken = real.select("kind", F.col("entity").alias("surrogate"))
        if settled is not None:
            taken = taken.unionByName(settled.select("kind", "surrogate"))
        order = Window.partitionBy("kind", "surrogate").orderBy("entity")
        drawn = cut_lineage(drawn.join(taken.withColumn("taken", F.lit(True)).distinct(), ["kind", "surrogate"], "left")
                            .withColumn("good", F.col("taken").isNull() & (F.row_number().over(order) == 1)).drop("taken"))
        good = drawn.where("good").select("kind", "entity", "surrogate")
        settled = good if settled is None else settled.unionByName(good)
        pending, attempt = drawn.where("not good").select("kind", "entity"), attempt + 1
        if pending.isEmpty():
            return settled


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """Every document with its personal data replaced: doc_id, text, replaced (a count).

    Null texts stay null, and texts without personal data stay as they are.
    Repeated rows are kept and treated alike.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    found = (rows.where(F.col("text").rlike(CLUE))
             .select("doc_id", "version", F.regexp_extract_all("text", F.lit(f"({PERSON})"), F.lit(1)).alias("people"),
                     F.regexp_extract_all("text", F.concat(F.lit("("), pattern_for(F.col("text")), F.lit(")")), F.lit(1)).alias("entities"))
             .where(F.size("entities") > 0).distinct())
    places = cut_lineage(found.select("doc_id", "version", "people", F.posexplode("entities").alias("at", "written"))
                         .withColumn("kind", type_of(F.col("written"), F.col("people"))).drop("people").withColumn("entity", canonical(F.col("kind"), F.col("written"))))
    surrogates = choose_surrogates(places, key)
    written = F.when(F.col("kind").isin("card", "phone", "ssn"), pour(F.col("written"), F.col("surrogate"))).otherwise(F.col("surrogate"))
    texts = (places.join(surrogates, ["kind", "entity"]).groupBy("doc_id", "version")
             .agg(F.array_sort(F.collect_list(F.struct("at", written.alias("text")))).alias("new")))
    same = (rows["version"] == texts["version"]) & rows["doc_id"].eqNullSafe(texts["doc_id"])
    pieces = F.split("text", pattern_for(F.col("text")), -1)
    text = F.when(F.col("new").isNull(), F.col("text")).otherwise(
        F.array_join(F.zip_with(pieces, F.col("new.text"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""))
    return rows.join(texts, same, "left").select(rows["doc_id"], text.alias("text"), F.coalesce(F.size("new"), F.lit(0)).alias("replaced"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str = "surrogates-1") -> DataFrame:
    """All documents, free of personal data. Set a secret ``key`` where texts leave the house."""
    return replace_entities(spark.read.parquet(f"{tables_dir}/documents.parquet"), key)
