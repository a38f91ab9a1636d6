"""Replacing personal data and secrets by surrogates.

Every detected value gets a keyed surrogate of its own kind: the same classes
of characters at the same places, a valid check digit for cards, numbers up to 254 in addresses, and names
of the same script with an ending usual for the person's gender. The same value always
gets the same surrogate, and a surname that follows a title somewhere in a text is replaced
in all of that text. Surrogates are checked against each other and against all
detected values; those that clash are drawn again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import kept

MALE, FEMALE = r"Mr\.?|Herr|Monsieur|Señor|г-н", r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Señora|г-жа"
# A word with its inner hyphens and apostrophes, but without a possessive ending.
WORD = r"[\p{L}\p{M}]++(?:(?:-|['’](?!s(?!\p{L})))[\p{L}\p{M}]++)*+"
INITIALS = r"(?:\p{Lu}\.-?)++"
PARTICLES = r"(?:(?:van|von|vom|zu|zur|der|den|ter|de|del|della|di|da|dos|du|la|las|los|le|el|al|bin|ibn|y|e) )*+"
NAME = rf"{PARTICLES}(?:{INITIALS}|(?=(?:[dl]['’])?\p{{Lu}}){WORD})"
# A single capital after a name belongs to it only with a full stop or before one more name.
NAMES = rf"{NAME}(?: (?!\p{{Lu}}(?![\p{{L}}\p{{M}}.'’-])(?! \p{{Lu}})|I ){NAME})*+"
# A digit of a phone number with what may stand before it.
DIGIT = r"(?:[ ./()-]{0,2}\d)"
# With an area code in brackets, in groups of 3, 3 and 4 digits, or from a leading 0 on; dates are no phone numbers.
NATIONAL = (
    r"(?<![\w+.,/-])(?:\(0?[1-9]\d{1,3}\)(?:[ .-]?\d){6,8}|(?:1[ .-])?[2-9]\d\d(?:-\d{3}-|\.\d{3}\.| \d{3}[ -])\d{4}"
    r"|(?!\d\d[./-]\d\d[./-](?:19|20)\d\d(?!\d))0[1-9](?:[ ./-]?\d){7,9})(?![\d-])"
)
LABEL = r"(?i:\b(?:password|secret|api_key|token) {0,1}[=:] {0,1}[\"']{0,1})"
# Kinds in the order in which they are tried at a place.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "secret": rf"(?<={LABEL})(?=[^\s\"'\p{{L}}\d]*+[\p{{L}}\d])[^\s\"']{{6,}}+",
    "card": r"(?<![\d.-])(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?:\1\d{3})?|\d{4}[ -]?\d{6}[ -]?\d{4,5}|\d{12,19})(?![\d-])",
    "phone": rf"(?<![\w+])\+(?:1{DIGIT}{{10}}|3[34]{DIGIT}{{9}}|\d{DIGIT}{{4,14}})(?!\d)|{NATIONAL}",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "man": rf"(?<![\p{{L}}])(?:{MALE}) {NAMES}",
    "woman": rf"(?<![\p{{L}}])(?:{FEMALE}) {NAMES}",
}
# The card pattern refers to its own group, so kinds before it must not capture.
ANY = "|".join(PATTERNS.values())
# A text that no pattern can match has neither these characters nor one of these words.
CHARACTERS, TITLES = "[0-9@=:]", ["Mr", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Señor", "г-н", "г-жа", "AKIA", "ASIA"]
DRAWS = 6
NUMBER = r"^\d(?:[ -]?\d){11,18}$"
DIGITS, LATIN, CYRILLIC = "0123456789", "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя"


def _kind(value: Column) -> Column:
    """The kind of a detected value, told from the value alone."""
    return (
        F.when(value.rlike(r"^[^\s@]+@[A-Za-z0-9.-]+$"), "email").when(value.rlike(r"^(AKIA|ASIA)[0-9A-Z]{16}$"), "access_key")
        .when(value.rlike(NUMBER), "card").when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "address")
        .when(value.rlike(r"^[+(]?\d[\d ./()-]+$"), "phone").when(value.rlike(f"^(?:{FEMALE}) "), "woman")
        .when(value.rlike(f"^(?:{MALE}) "), "man").otherwise("secret")
    )


def _check_sum(number: Column, first: int = 0) -> Column:
    """Sum of the digits from the back, of which every other one counts double; the last one does if ``first`` is 1."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    doubled = F.transform(digits, lambda d, at: F.when((at + first) % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d)


def _detected(found: Column, labelled: Column) -> Column:
    """The part of a match that is personal: unless labelled as a secret, a number of other than 16 digits needs a valid check digit."""
    length, valid = F.length(F.regexp_replace(found, r"\D", "")), _check_sum(found) % 10 == 0
    return (
        F.when(~found.rlike(NUMBER) | (length == 16) | labelled | valid, found)
        .when(found.rlike(r"^\d{4}([ -])\d{4}\1\d{4}\1\d{4}\1\d{3}$"), F.substring(found, 1, 19))
    )


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _surrogate(value: Column, kind: Column, key: str, attempt: Column) -> Column:
    """A value of the same form; ``attempt`` gives another one."""
    pick = lambda pool, seed, at: F.substring(F.lit(pool), F.pmod(F.xxhash64(seed, at), F.lit(len(pool))).cast("int") + 1, F.lit(1))
    seed = lambda part: F.xxhash64(F.lit(key), F.lower(part), attempt)

    def replaced(part: Column, kept_front: Column, kept_back: Column, ending: Column) -> Column:
        # All that concerns the whole part is computed once, so the work grows with its length only.
        whole = F.struct(
            seed(part).alias("seed"), part.rlike("^[0-9a-f]{16,}$").alias("hexadecimal"), kept_front.alias("front"), F.length(part).alias("length"),
            (F.length(part) - kept_back).alias("back"), ending.alias("ending"),
        )

        def one(of: Column, char: Column, at: Column) -> Column:
            small = F.when(of["hexadecimal"], pick("abcdef", of["seed"], at)).when(char.rlike(r"\p{IsCyrillic}"), pick(CYRILLIC, of["seed"], at)).otherwise(pick(LATIN, of["seed"], at))
            last = F.when(char.rlike(r"\p{IsCyrillic}"), F.translate(of["ending"], "ao", "ао")).otherwise(of["ending"])
            return (
                F.when((at < of["front"]) | (at >= of["back"]), char).when(char.rlike(r"\d"), pick(DIGITS, of["seed"], at))
                .when((at == of["length"] - 1) & of["ending"].isNotNull(), last).when(char.rlike(r"\p{Lu}"), F.upper(small)).when(char.rlike(r"\p{L}"), small).otherwise(char)
            )

        return _bound(whole, lambda of: F.array_join(F.transform(F.split(part, ""), lambda char, at: one(of, char, at)), ""))

    none, nothing = F.lit(0), F.lit(None).cast("string")
    front = F.when(kind == "access_key", 4).when(kind == "card", 1).when(kind == "phone", F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])|^\+\d|^\(?0", 0))).otherwise(0)
    back = F.when(kind == "email", F.length(F.substring_index(value, ".", -1)) + 1).otherwise(0)
    plain = replaced(value, front, back, nothing)
    card = _bound(plain, lambda drawn: F.concat(F.substring(drawn, F.lit(1), F.length(drawn) - 1), F.pmod(-_check_sum(F.substring(drawn, F.lit(1), F.length(drawn) - 1), 1), F.lit(10)).cast("string")))
    address = F.array_join(F.transform(F.split(value, r"\."), lambda part, at: (F.pmod(F.xxhash64(seed(value), at), F.lit(254)) + 1).cast("string")), ".")
    # Each name is replaced by itself, so a person's later mention by surname alone still fits.
    names = F.split(value, " ")
    ending = F.when(kind == "woman", "a").otherwise("o")
    first_name = lambda name, at: (at == 1) & (F.size(names) >= 3) & ~name.contains(".")
    named = F.array_join(
        F.transform(names, lambda name, at: F.when((at == 0) | name.rlike(r"^\p{Ll}+$"), name).otherwise(replaced(name, none, none, F.when(first_name(name, at), ending)))), " "
    )
    return F.when(kind == "card", card).when(kind == "address", address).when(kind.isin("man", "woman"), named).otherwise(plain)


def _longer(surrogate: Column, kind: Column, key: str, attempt: int) -> Column:
    """``surrogate`` with one more character for every ``DRAWS`` attempts, for forms that have no free values left."""
    more = lambda pool: F.concat(F.lit(""), *(
        F.substring(F.lit(pool), F.pmod(F.xxhash64(F.lit(key), "value", F.lit(attempt), F.lit(-k)), F.lit(len(pool))).cast("int") + 1, F.lit(1))
        for k in range(1, attempt // DRAWS + 1)
    ))
    return (
        F.when(kind == "email", F.concat(more(LATIN), surrogate)).when(kind.isin("card", "phone", "address"), F.concat(surrogate, more(DIGITS)))
        .otherwise(F.concat(surrogate, more(LATIN)))
    )


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value`` and ``surrogate`` of all different rows of ``values``; no two surrogates, and no surrogate and value, are equal.

    Of values that clash, the first in order keeps its surrogate; the others draw again,
    after some attempts with more characters than the value has.
    """
    open_, done, attempt = kept(values.select("value").distinct().withColumn("kind", _kind(F.col("value")))), None, 0
    taken = open_.select(F.col("value").alias("surrogate"))
    while True:
        surrogate = _surrogate(F.col("value"), F.col("kind"), key, F.lit(attempt))
        drawn = kept(open_.withColumn("surrogate", _longer(surrogate, F.col("kind"), key, attempt)))
        first = drawn.groupBy("surrogate").agg(F.min("value").alias("value")).join(taken, "surrogate", "left_anti")
        settled = kept(first.select("value", "surrogate"))
        done = settled if done is None else done.unionByName(settled)
        open_ = kept(open_.join(settled, "value", "left_anti"))
        if open_.isEmpty():
            return done
        taken, attempt = taken.union(settled.select("surrogate")), attempt + 1


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``n_replaced`` and ``text`` with all detected values replaced.

    ``key`` decides the surrogates; keep it secret. A null text stays null and repeated
    rows stay repeated.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    suspect = F.col("text").rlike(CHARACTERS)
    for title in TITLES:
        suspect |= F.col("text").contains(title)
    found = texts.where(suspect).select("row", "text", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("found")).where("size(found) > 0")
    # A secret may look like a number; only what stands before tells them apart.
    numbers = F.exists("found", lambda value: value.rlike(NUMBER))
    labelled = F.when(numbers, F.transform(F.split("text", ANY, -1), lambda before: before.rlike(f"{LABEL}$")))
    placed = found.withColumn("labelled", labelled).drop("text").dropDuplicates(["row"]).select("row", "labelled", F.posexplode("found").alias("place", "found"))
    placed = kept(placed.select("row", "place", "found", _detected(F.col("found"), F.coalesce(F.get("labelled", "place"), F.lit(False))).alias("value")))
    drawn = placed.where("value is not null").join(surrogates(placed.where("value is not null"), key), "value")
    # What turned out to be another number, or to follow a card's, stays.
    rest = F.expr("substring(found, length(value) + 1)")
    every = drawn.select("row", "place", F.concat("surrogate", rest).alias("surrogate"), F.lit(1).alias("n")).union(
        placed.where("value is null").select("row", "place", "found", F.lit(0))
    )
    replaced = every.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("new"), F.sum("n").cast("int").alias("n"))
    # The last name of each person, to be found again where it stands without a title.
    last = lambda column: F.substring_index(column, " ", -1)
    surnames = (
        drawn.where(F.col("value").rlike(f"^(?:{MALE}|{FEMALE}) ") & last(F.col("value")).rlike(r"^[^.]{2,}$"))
        .groupBy("row", last(F.col("value")).alias("name")).agg(F.min(last(F.col("surrogate"))).alias("other"))
        .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("name", "other"))).alias("surnames"))
    )
    between = F.split("text", ANY, -1)
    words = F.transform(between, lambda text: F.regexp_extract_all(text, F.lit(rf"{WORD}|[^\p{{L}}\p{{M}}]++|."), F.lit(0)))
    parts = F.when(F.col("surnames").isNull(), F.transform(between, lambda text: F.array(text))).otherwise(words)
    renamed = lambda word: F.coalesce(F.element_at("surnames", word), word)
    rebuilt = F.array_join(F.zip_with("parts", F.col("new.surrogate"), lambda part, new: F.concat(F.array_join(F.transform(part, renamed), ""), F.coalesce(new, F.lit("")))), "")
    mentions = F.when(F.col("surnames").isNull(), 0).otherwise(F.size(F.filter(F.flatten("parts"), lambda word: F.element_at("surnames", word).isNotNull())))
    return (
        texts.join(replaced.join(surnames, "row", "left"), "row", "left").withColumn("parts", F.when(F.col("new").isNotNull(), parts))
        .select(
            "doc_id", F.when(F.col("new").isNull(), 0).otherwise(F.col("n") + mentions).alias("n_replaced"),
            F.when(F.col("new").isNull(), F.col("text")).otherwise(rebuilt).alias("text"),
        )
    )


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of ``documents`` with personal data and secrets replaced."""
    return with_surrogates(read_table(spark, data_dir, "documents"), key="documents")
