"""Personal data replaced by surrogates that keep its type, form and identity.

E-mail addresses, phone, card and account numbers, network addresses, secret
keys and names after a title are found by patterns. Every distinct value, in
whatever spelling, gets one surrogate, derived from it and a secret key: digits
become digits, letters become letters of their script and case, and a name a
name fit for its title's gender. So the same person stays the same throughout
the corpus, and different ones stay different: surrogates that two values share,
or that are themselves someone's real value, are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmeans.llm.storage import stored
from sparkmeans.sources.tables import read_table

#: Titles by gender, and given names to choose from by gender and script.
MALE_TITLES = ["Mr", "Sir", "Herr", "Señor", "Monsieur", "Господин"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Madam", "Frau", "Señora", "Madame", "Госпожа"]
GIVEN = {
    ("male", "latin"): ["Adam", "Bruno", "David", "Emil", "Hugo", "Jonas", "Leon", "Martin", "Oscar", "Paul"],
    ("female", "latin"): ["Alice", "Clara", "Diana", "Elena", "Hanna", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    ("male", "cyrillic"): ["Антон", "Борис", "Денис", "Иван", "Максим", "Олег", "Павел", "Роман"],
    ("female", "cyrillic"): ["Алина", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
}
SYLLABLES = {
    "latin": ["ba", "den", "fal", "gor", "hel", "ka", "lin", "mar", "nor", "pel", "ros", "sten", "tal", "ver", "wil", "zan"],
    "cyrillic": ["ба", "ден", "вол", "гор", "ка", "лин", "мар", "нов", "пел", "рос", "сан", "тал", "вер", "зан", "жук", "мил"],
}
#: A capitalized word, also with capitals, hyphens and apostrophes inside; a possessive 's is not part of it.
NAME = r"(?=\p{Lu}[\p{L}'’-]{0,64}\p{Ll})\p{Lu}(?:\p{L}|['’-]\p{Lu}(?=\p{L}))+"
#: Round millions in groups of three digits, and ranges of years, which look like phone numbers.
NO_PHONE = r"(?![1-9]\d{0,2}[ .]\d00[ .]000(?!\d)|(?:19|20)\d\d[ .-](?:19|20)\d\d(?!\d))"
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "secret": r"(?=[a-fA-F]{0,31}\d)[0-9a-fA-F]{32,128}(?![\p{L}\p{N}])",
    "account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?![\p{L}\p{N}])",
    "card": r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?!\d)",
    "address": r"(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\p{N}])",
    "phone": NO_PHONE + r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{8,15}(?!\d)",
    "number": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "name": rf"(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.? {NAME}(?: {NAME})?",
}
#: A match begins where no word goes on. The card pattern's group is the only one.
ENTITY = r"(?<![\p{L}\p{N}_])(?:" + "|".join(PATTERNS.values()) + ")"


def _kind(value: Column) -> Column:
    found = F.lit(None)
    for kind, pattern in reversed(PATTERNS.items()):
        found = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(kind)).otherwise(found)
    return found


def _script(value: Column) -> Column:
    return F.when(value.rlike(r"\p{IsCyrillic}"), F.lit("cyrillic")).otherwise(F.lit("latin"))


def _identity(value: Column, kind: Column) -> Column:
    """What the spellings of one value share: letters and digits; for names the surname."""
    plain = F.lower(F.regexp_replace(value, r"[^+\p{L}\p{N}]", ""))
    surname = F.lower(F.regexp_replace(F.regexp_extract(value, r"(\S+)$", 1), r"\P{L}", ""))
    return F.when(kind == "name", surname).when(kind.isin("address", "email"), F.lower(value)).otherwise(plain)


def _draw(digest: Column, at: Column, choices: Column | int) -> Column:
    """A number below ``choices`` from the ``at``-th byte of a hex digest of 64 bytes."""
    byte = F.conv(F.substring(digest, (at % 64 * 2 + 1).cast("int"), F.lit(2)), 16, 10).cast("int")
    return byte % choices


def _pick(values: list[str], digest: Column, at: int) -> Column:
    return F.get(F.array(*map(F.lit, values)), _draw(digest, F.lit(at), len(values)))


def _surrogate(kind: Column, identity: Column, digest: Column, attempt: Column) -> Column:
    """Another identity of the same kind. Names get longer with every attempt, so they don't run out."""

    def other(c: Column, i: Column) -> Column:
        def draw(text: str) -> Column:
            return F.substring(F.lit(text), _draw(digest, i, len(text)) + 1, F.lit(1))

        return (
            F.when(c.rlike("[0-9]"), F.when((i == 1) & identity.startswith("+"), c).otherwise(draw("0123456789")))
            .when(c.rlike("[a-z]") & (kind == "secret"), draw("abcdef"))
            .when(c.rlike("[a-z]"), draw("abcdefghijklmnopqrstuvwxyz"))
            .when(c.rlike(r"\p{IsCyrillic}"), draw("абвгдежзиклмнопрстуфхцчшэюя"))
            .when(c.rlike(r"\p{L}"), draw("abcdefghijklmnopqrstuvwxyz"))
            .otherwise(c)
        )

    kept = F.when(kind == "email", F.regexp_extract(identity, r"\.[^.]*$", 0)).otherwise(F.lit(""))
    changed = F.left(identity, F.length(identity) - F.length(kept))
    letters = F.transform(F.split(changed, ""), other)
    octets = F.concat_ws(".", *[(_draw(digest, F.lit(i), 254) + 1).cast("string") for i in range(4)])

    def syllables(script: str, n: Column) -> Column:
        known = F.array(*map(F.lit, SYLLABLES[script]))
        places = F.slice(F.sequence(F.lit(0), n), F.lit(1), n)
        return F.array_join(F.transform(places, lambda i: F.get(known, _draw(digest, i, len(SYLLABLES[script])))), "")

    name = F.when(_script(identity) == "cyrillic", syllables("cyrillic", attempt + 4)).otherwise(syllables("latin", attempt + 4))
    for (gender, script), names in GIVEN.items():
        # Syllables go in front, as the end of a given name shows its gender.
        given = F.concat(syllables(script, attempt), F.lower(_pick(names, digest, 63)))
        name = F.when(kind == f"{gender} {script}", given).otherwise(name)
    return F.when(kind == "address", octets).when((kind == "name") | kind.contains(" "), name).otherwise(F.concat(F.array_join(letters, ""), kept))


def _given_kind(value: Column, given: Column) -> Column:
    """Gender and script of a given name, null without one: given names are told apart within them."""
    male = value.rlike(f"^(?:{'|'.join(MALE_TITLES)})[. ]")
    return F.when(given != "", F.concat_ws(" ", F.when(male, F.lit("male")).otherwise(F.lit("female")), _script(given)))


def _spell(value: Column, kind: Column, surrogate: Column, given: Column) -> Column:
    """The surrogate in the form of ``value``: its punctuation, its capitals, its title; ``given`` is null without a given name."""
    plain = F.regexp_replace(surrogate, r"[^+\p{L}\p{N}]", "")

    def put(c: Column, i: Column) -> Column:
        nth = F.length(F.regexp_replace(F.left(value, i + 1), r"[^+\p{L}\p{N}]", ""))
        new = F.substring(plain, nth, F.lit(1))
        return F.when(c.rlike(r"[^+\p{L}\p{N}]"), c).when(c.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    formed = F.array_join(F.transform(F.split(value, ""), put), "")
    title = F.regexp_extract(value, r"^\S+ ", 0)
    first = F.coalesce(F.concat(F.initcap(given), F.lit(" ")), F.lit(""))
    full = F.concat(title, first, F.initcap(surrogate))
    return F.when(kind == "name", full).when(kind == "address", surrogate).otherwise(formed)


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """(value, kind, surrogate) for the distinct values of ``values`` (value).

    Values of one identity have surrogates of one identity; different ones never do, nor is a
    surrogate a real value of its kind.
    """
    kinds = values.distinct().withColumn("kind", _kind(F.col("value")))
    given = F.when(F.col("kind") == "name", F.lower(F.regexp_extract("value", r"^\S+ (\S+) \S+$", 1)))
    named = kinds.withColumn("identity", _identity(F.col("value"), F.col("kind"))).withColumn("given", given)
    known = stored(named.withColumn("given_kind", _given_kind(F.col("value"), F.col("given"))), "entities")
    givens = known.where("given_kind is not null").select(F.col("given_kind").alias("kind"), F.col("given").alias("identity"))
    identities = known.select("kind", "identity").union(givens).distinct()
    real = identities.select("kind", F.col("identity").alias("other")).withColumn("taken", F.lit(True))
    digest = F.sha2(F.concat_ws("\n", F.lit(key), "kind", "identity", F.col("attempt").cast("string")), 512)
    table = identities.withColumn("attempt", F.lit(0))
    shared = Window.partitionBy("kind", "other").orderBy("attempt", "identity")
    for _ in range(100):
        drawn = table.withColumn("other", _surrogate(F.col("kind"), F.col("identity"), digest, F.col("attempt")))
        checked = drawn.join(real, ["kind", "other"], "left").withColumn("nth", F.row_number().over(shared))
        again = F.col("taken").isNotNull() | (F.col("nth") > 1)
        table = stored(checked.select("kind", "identity", "attempt", "other", again.alias("again")), "surrogates")
        if table.where("again").isEmpty():
            break
        table = table.select("kind", "identity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))
    else:
        raise ValueError("there are more values of a kind than surrogates for them")
    first = table.select(F.col("kind").alias("given_kind"), F.col("identity").alias("given"), F.col("other").alias("other_given"))
    spelt = _spell(F.col("value"), F.col("kind"), F.col("other"), F.col("other_given"))
    return known.join(table, ["kind", "identity"]).join(first, ["given_kind", "given"], "left").select("value", "kind", spelt.alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``.

    ``key`` decides the surrogates; who doesn't know it can't trace them back. Everything else in a
    text stays as it is, null texts stay null, and repeated rows are treated alike. An input column
    called ``n_replaced`` is replaced.
    """
    kept = docs.drop("n_replaced")
    others = [c for c in kept.columns if c != text]
    found = F.regexp_extract_all(F.col(text), F.lit(ENTITY), F.lit(0))
    marked = kept.withColumn("_values", F.coalesce(found, F.array().cast("array<string>")))
    clean = marked.where(F.size("_values") == 0).select(*kept.columns, F.lit(0).alias("n_replaced"))
    dirty = marked.where(F.size("_values") > 0)
    table = surrogate_table(dirty.select(F.explode("_values").alias("value")), key)
    row = F.struct(F.monotonically_increasing_id().alias("n"), *others).alias("_row")
    pieces = dirty.select(row, F.split(text, ENTITY, -1).alias("_gaps"), "_values")
    pieces = pieces.select("_row", F.posexplode(F.arrays_zip("_gaps", "_values")).alias("_at", "_piece"))
    pieces = pieces.select("_row", "_at", F.col("_piece._gaps").alias("_gap"), F.col("_piece._values").alias("value"))
    filled = pieces.join(table, "value", "left")
    piece = F.struct("_at", F.concat("_gap", F.coalesce("surrogate", F.lit(""))).alias("said"))
    whole = filled.groupBy(F.col("_row.n")).agg(
        F.first("_row").alias("_row"), F.sort_array(F.collect_list(piece)).alias("_pieces"), F.count("value").alias("_n")
    )
    joined = F.array_join(F.transform("_pieces", lambda p: p["said"]), "").alias(text)
    columns = [joined if c == text else F.col(f"_row.`{c}`") for c in kept.columns]
    return clean.union(whole.select(*columns, F.col("_n").cast("int").alias("n_replaced")))


def pseudonymize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many places that were."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key="documents")
