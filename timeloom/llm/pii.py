"""Replace personal data by surrogates of the same kind.

E-mail addresses, telephone and card numbers, IP addresses, secret tokens and titled names are
found by patterns. Each distinct entity gets one surrogate, drawn from a keyed digest, so that
all its mentions still agree with one another and nobody without the key can reverse it.
Surrogates keep the kind, the length and layout of numbers, and the gender and script of names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeloom.llm.common import text_of
from timeloom.session import staged

#: Kinds of entities, the first that fits wins. Each pattern starts where a run of its signs starts.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]{1,64}@[A-Za-z0-9\-]{1,63}(?:\.[A-Za-z0-9\-]{1,63})+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "ip6": r"(?<![\w:])(?=[0-9A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    # Hexadecimal keys, access key ids, and long tokens that mix three digits with letters of both cases.
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{32,}|A[KS]IA[0-9A-Z]{16}"
              r"|(?=(?:[A-Za-z_]{0,40}\d){3})(?=[0-9a-z_]{0,64}[A-Z])(?=[0-9A-Z_]{0,64}[a-z])[0-9A-Za-z_]{24,})(?![0-9A-Za-z])",
    "card": r"(?<![\d+])\d(?:[ \-]?\d){12,18}(?![0-9A-Za-z])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .\-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .\-]?\d{2,4}){1,4}|(?:\(\d{3}\) ?|\d{3}[.\-])\d{3}[.\-]\d{4})(?!\d)",
    "name": r"(?<!\p{L})(?:Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Господин|Госпожа)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
TITLE = r"^(\p{L}+\.? )"
FEMALE = r"^(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Госпожа)"
#: Titles of either gender; given names that end in these letters then count as female.
NEUTRAL = r"^(?:Dr|Prof)"
FEMALE_END = r"[aая]$"
CYRILLIC = r"\p{IsCyrillic}+$"
#: A word that may be a name mentioned without a title.
CAPITALISED = r"(?<!\p{L})\p{Lu}\p{Ll}+(?!\p{L})"
#: Given names by script and gender, and the syllables of made-up surnames.
NAMES = {
    (False, True): "Anna Clara Elena Helen Irene Julia Laura Maria Nora Olivia Paula Rosa Sara Sofia Teresa Vera",
    (False, False): "Adam Albert Carl Daniel David Felix Hugo Jonas Leon Lucas Martin Oscar Paul Simon Thomas Victor",
    (True, True): "Анна Вера Галина Дарья Елена Ирина Лариса Мария Нина Ольга Полина Раиса Софья Тамара Ульяна Юлия",
    (True, False): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий",
}
SYLLABLES = {False: "ba be do fa ga hel ka lo mar na or pe ri sa to vel", True: "ба бе до фа га хел ка ло мар на ор пе ри са то вел"}


def _kind(entity: Column) -> Column:
    found = F.lit("name")
    for kind, pattern in reversed(list(PATTERNS.items())):
        found = F.when(entity.rlike(f"^(?:{pattern})$"), kind).otherwise(found)
    return found


def _parts(kind: Column, entity: Column) -> Column:
    """What is replaced in a mention, as (kind, identity).

    Mentions of one entity agree in identity: the digits of numbers, the lower-case text of
    addresses. Given name and surname are entities of their own, so that a person keeps them
    under any title.
    """
    def part(kind: Column, identity: Column) -> Column:
        return F.struct(kind.alias("kind"), identity.alias("identity"))

    names = F.split(F.regexp_replace(entity, TITLE, ""), " ")
    given = F.element_at(names, 1)
    female = F.when(entity.rlike(NEUTRAL), given.rlike(FEMALE_END)).otherwise(entity.rlike(FEMALE))
    surname = part(F.lit("surname"), F.element_at(names, -1))
    person = F.when(F.size(names) == 2, F.array(part(F.when(female, "female").otherwise("male"), given), surname)).otherwise(F.array(surname))
    identity = F.when(kind.isin("card", "phone"), F.regexp_replace(entity, r"\D", "")).when(kind == "secret", entity).otherwise(F.lower(entity))
    return F.when(kind == "name", person).otherwise(F.array(part(kind, identity)))


def _number(digest: Column, at: Column | int, below: int) -> Column:
    """The at-th number of a digest, from 0 to below - 1."""
    start = F.pmod(F.lit(at) if isinstance(at, int) else at, F.lit(60)) + 1
    return F.pmod(F.conv(digest.substr(start, F.lit(4)), 16, 10).cast("long"), F.lit(below)).cast("int")


def _surrogate(kind: Column, identity: Column, digest: Column, draw: Column) -> Column:
    """A made-up value of the kind. Names grow with the number of draws, so that they never run out."""
    def pick(words: str, at: Column | int) -> Column:
        return F.element_at(F.lit(words.split()), _number(digest, at, 16) + 1)

    digits = F.array_join(F.transform(F.sequence(F.lit(1), F.length(identity)), lambda i: _number(digest, i * 3, 10).cast("string")), "")
    address = F.concat(F.lit("user."), digest.substr(1, 12), F.lit("@example.org"))
    # Private addresses first, then the range reserved for no host.
    ip = F.concat_ws(".", F.when(draw == 0, 10).otherwise(240 + _number(digest, 20, 15)).cast("string"), *[_number(digest, 5 * i, 256).cast("string") for i in range(3)])
    ip6 = F.concat_ws(":", F.lit("fd00"), *[digest.substr(1 + 4 * i, 4) for i in range(7)])
    hexadecimal = identity.rlike("^[0-9a-fA-F]+$")

    def sign(c: Column, i: Column) -> Column:
        letter = F.chr(97 + F.when(hexadecimal, _number(digest, i * 3, 6)).otherwise(_number(digest, i * 3, 26)))
        return F.when(c.rlike("[0-9]"), _number(digest, i * 3, 10).cast("string")).when(c.rlike("[a-z]"), letter).when(c.rlike("[A-Z]"), F.upper(letter)).otherwise(c)

    secret = F.array_join(F.transform(F.split(identity, ""), sign), "")

    def by_script(make) -> Column:
        return F.when(identity.rlike(CYRILLIC), make(True)).otherwise(make(False))

    def given(female: bool) -> Column:
        return by_script(lambda cyrillic: F.array_join(F.transform(F.sequence(F.lit(0), draw), lambda i: pick(NAMES[cyrillic, female], 4 * i)), "-"))

    surname = by_script(lambda cyrillic: F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), draw + 5), lambda i: pick(SYLLABLES[cyrillic], 4 * i)), "")))
    return (F.when(kind == "email", address).when(kind == "ip", ip).when(kind == "ip6", ip6).when(kind == "secret", secret)
            .when(kind == "female", given(True)).when(kind == "male", given(False)).when(kind == "surname", surname).otherwise(digits))


def surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """(kind, identity, surrogate) for distinct (kind, identity).

    Two entities never share a surrogate, and no surrogate is itself an entity of the corpus:
    where this happens, all but one of them draw again until no collision is left.
    """
    drawn = entities.withColumn("draw", F.lit(0))
    taken = entities.select(F.col("kind").alias("t_kind"), F.col("identity").alias("taken"))
    while True:
        digest = F.sha2(F.concat_ws("\x1f", F.lit(secret), "kind", "identity", "draw"), 256)
        made = drawn.select("kind", "identity", "draw", _surrogate(F.col("kind"), F.col("identity"), digest, F.col("draw")).alias("surrogate"))
        clash = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("draw", "identity")) > 1
        judged = staged(made.withColumn("clash", clash).join(taken, (F.col("kind") == F.col("t_kind")) & (F.col("surrogate") == F.col("taken")), "left")
                        .select("kind", "identity", "draw", "surrogate", (F.col("clash") | F.col("taken").isNotNull()).alias("again")), "pii-surrogates")
        if judged.where("again").isEmpty():
            return judged.select("kind", "identity", "surrogate")
        drawn = judged.select("kind", "identity", (F.col("draw") + F.col("again").cast("int")).alias("draw"))


def _in_layout(entity: Column, kind: Column, surrogate: Column) -> Column:
    """Digits of a surrogate number in the layout of the mention; other surrogates as they are."""
    signs = F.split(entity, "")
    digits_before = F.transform(signs, lambda c, i: F.length(F.regexp_replace(entity.substr(F.lit(1), i + 1), r"\D", "")))
    laid = F.array_join(F.zip_with(signs, digits_before, lambda c, n: F.when(c.rlike(r"\d"), surrogate.substr(n, F.lit(1))).otherwise(c)), "")
    return F.when(kind.isin("card", "phone"), laid).otherwise(surrogate)


def _rename(piece: Column, names: Column) -> Column:
    """Text between mentions, with the names that the document mentions elsewhere with a title replaced."""
    words = F.regexp_extract_all(piece, F.lit(CAPITALISED), F.lit(0))
    renamed = F.zip_with(F.split(piece, CAPITALISED, -1), words, lambda gap, word: F.concat(gap, F.coalesce(F.try_element_at(names, word), word, F.lit(""))))
    return F.array_join(renamed, "")


def replace_personal_data(docs: DataFrame, key: str, text: str, secret: str) -> DataFrame:
    """(key, text, replaced): every text with surrogates, and how many mentions were replaced.

    One row per input row. Null texts count as empty. The same secret gives the same surrogates
    for the same corpus; an empty one is refused. Names are found by their titles; elsewhere in
    such a document the same names are replaced without a title, too, and not counted.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    rows = docs.select(F.col(key).alias("key"), text_of(F.col(text)).alias("text")).withColumn("doc", F.xxhash64("key", "text"))
    # Stored with what was found, so that texts without a mention are never shuffled.
    texts = staged(rows.withColumn("found", F.regexp_extract_all("text", F.lit(ANY), F.lit(0))), "pii-texts")
    holders, others = texts.where(F.size("found") > 0), texts.where(F.size("found") == 0)
    mentions = holders.select("doc", F.posexplode("found").alias("at", "entity")).withColumn("kind", _kind(F.col("entity")))
    parts = staged(mentions.select("doc", "at", "entity", F.posexplode(_parts(F.col("kind"), F.col("entity"))).alias("nth", "part"))
                   .select("doc", "at", "entity", "nth", "part.kind", "part.identity"), "pii-mentions")
    chosen = surrogates(parts.select("kind", "identity").distinct(), secret).select(F.col("kind").alias("k"), F.col("identity").alias("i"), "surrogate")
    named = F.col("kind").isin("female", "male", "surname")
    new = staged(parts.join(chosen, (F.col("kind") == F.col("k")) & (F.col("identity") == F.col("i"))).select(
        "doc", "at", "nth", "kind", "identity", F.when(named, F.regexp_extract("entity", TITLE, 1)).otherwise("").alias("title"),
        _in_layout(F.col("entity"), F.col("kind"), F.col("surrogate")).alias("new")), "pii-replacements")
    whole = F.array_join(F.transform(F.array_sort(F.collect_set(F.struct("nth", "new"))), lambda m: m["new"]), " ")
    by_mention = new.groupBy("doc", "at").agg(F.concat(F.first("title"), whole).alias("new"))
    by_doc = by_mention.groupBy(F.col("doc").alias("d")).agg(F.array_sort(F.collect_list(F.struct("at", "new"))).alias("new"))
    # A word that is both a given name and a surname in one document stands for the surname.
    names = new.where(named).groupBy("doc", "identity").agg(F.max_by("new", "kind").alias("new")).groupBy(F.col("doc").alias("n")).agg(
        F.map_from_entries(F.collect_list(F.struct("identity", "new"))).alias("names"))
    by_doc = by_doc.join(names, F.col("d") == F.col("n"), "left")
    pieces = F.zip_with(F.split("text", ANY, -1), "new", lambda piece, m: F.concat(
        F.when(F.col("names").isNull(), piece).otherwise(_rename(piece, F.col("names"))), F.coalesce(m["new"], F.lit(""))))
    replaced = holders.join(by_doc, F.col("doc") == F.col("d")).select("key", F.array_join(pieces, "").alias("text"), F.size("new").alias("replaced"))
    return replaced.unionByName(others.select("key", "text", F.lit(0).alias("replaced")))
