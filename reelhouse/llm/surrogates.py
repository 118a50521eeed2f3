"""Replace personal data in texts by keyed surrogates.

Detected are e-mail addresses, phone numbers, payment cards, IPv4 addresses,
access keys, passwords and tokens, and names after a form of address.  A surrogate
looks like what it replaces: letters stay letters of the same script and case
(vowels stay vowels), digits stay digits, punctuation and spacing stay, cards keep
a valid check digit and addresses keep valid parts.  Names keep their form of
address and their endings, and with them their gender.

The same entity gets the same surrogate everywhere, however it is spaced or
cased.  No two entities share a surrogate, and no surrogate is an entity that
occurs in the corpus: all distinct entities are checked, and those that collide
draw again, longer ones if need be.  Everything is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.sources.tables import read_table
from reelhouse.storage import written

# ---------------------------------------------------------------- detection

ADDRESSED = "Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Г-н|Г-жа"

# Each kind: what it looks like, and its parts: kept beginning, replaced middle, kept end.
KINDS = {
    "email": (
        r"(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)*\.\p{L}{2,}",
        r"^()(.*)(\.\p{L}+)$",
    ),
    "secret": (
        r"""(?i:(?<![\p{L}\p{N}])(?:password|passwd|secret(?:[_-](?:access[_-])?key)?|token|api[_-]?key)\s*[=:]\s*["']?)[^\s"',;\p{L}\p{N}]*[\p{L}\p{N}][^\s"',;]*""",
        r"""^([\w-]+\s*[=:]\s*["']?)(.*)()$""",
    ),
    "key": (r"\bAKIA[0-9A-Z]{16}\b", r"^(AKIA)(.*)()$"),
    "ip": (r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)", r"^()(.*)()$"),
    "card": (r"(?<![\w+-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])", r"^(\d)(.*)()$"),
    "phone": (
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w)"
        # National numbers: 212-555-0100, 01 23 45 67 89, 020 7946 0000 or 030 1234567.
        r"|(?<![\w+]|\d[.-])(?:(?:1[ .-])?[2-9]\d\d(?<dash>[ .-])[2-9]\d\d\k<dash>\d{4}"
        r"|0[1-9](?<dot>[ .-])\d\d(?:\k<dot>\d\d){3}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,5})(?!\w|[.-]\d)",
        r"^((?:\+\d{1,3}|1)(?=[ .(-])|)(.*)()$",
    ),
    "name": (
        rf"\b(?:{ADDRESSED})\b\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?",
        r"^([^ ]+ )(.*)()$",
    ),
}
ENTITY = "|".join(f"(?:{shape})".replace(r"([ -]?)", rf"(?<gap>[ -]?)").replace(r"\1", r"\k<gap>") for shape, _ in KINDS.values())

# Every entity has one of these characters or a form of address; both are quick to look for.
HINTS = ("[0-9@=:]", rf"\b(?:{ADDRESSED})\b")

# Letters that stand in for each other: vowels and consonants of each script and case.
LETTERS = (
    "aeiou", "bcdfghjklmnpqrstvwxz",
    "AEIOU", "BCDFGHJKLMNPQRSTVWXZ",
    "аеиоуэюя", "бвгджзклмнпрстфхцчш",
    "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
    "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)
# Letters for all others of a script, and for what is left.
SCRIPTS = {
    r"\p{IsHan}": "山水木火土石田林川雪月星花草雨风",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsArabic}": "بتجحدرسشصطعفقكلمنه",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsDevanagari}": "कखगचजटडतदनपबमरलवसह",
    r"[À-ÖØ-Þ]": "ÀÂÄÅÈÉÊÎÔÖÛÜ",
    r"[ß-öø-ÿ]": "àâäåèéêîôöûü",
    r"\p{Lu}": "BCDFGHJKLMNPQRSTVWXZ",
    r"\p{L}": "bcdfghjklmnpqrstvwxz",
    r"\p{N}": "123456789",
}
DIGITS = "123456789"
DRAWS_PER_LENGTH = 3  # after so many draws a surrogate gets a character more, as all of its form may be taken


def kind_of(entity: Column) -> Column:
    """The first kind whose shape an entity has."""
    kind = F.lit(None)
    for name, (shape, _) in reversed(KINDS.items()):
        kind = F.when(entity.rlike(f"^(?:{shape})$"), name).otherwise(kind)
    return kind


def _part(entity: Column, kind: Column, group: int) -> Column:
    part = F.lit("")
    for name, (_, parts) in KINDS.items():
        part = F.when(kind == name, F.regexp_extract(entity, parts, group)).otherwise(part)
    return part


def _bound(body: Callable[[Column], Column], **values: Column) -> Column:
    """``body`` of a struct with the given fields, each of which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(F.struct(*[value.alias(name) for name, value in values.items()])), body), F.lit(0))


def _same_for_all(middle: Column, kind: Column) -> Column:
    bare = F.regexp_replace(F.lower(middle), r"[^\p{L}\p{N}@.]", "")
    return F.when(kind.isin("phone", "card"), F.regexp_replace(middle, r"\D", "")).otherwise(bare)


def identity(entity: Column, kind: Column) -> Column:
    """What two mentions of one entity have in common: its replaced part without case, spacing and punctuation."""
    return _bound(lambda e: _same_for_all(e["middle"], e["kind"]), middle=_part(entity, kind, 2), kind=kind)


# ---------------------------------------------------------------- replacement


def _draw(seed: Column, place: Column, choices: int | Column) -> Column:
    return F.pmod(F.xxhash64(seed, place), F.lit(choices) if isinstance(choices, int) else choices).cast("int")


def _pick(letters: str, seed: Column, place: Column) -> Column:
    return F.substring(F.lit(letters), _draw(seed, place, len(letters)) + 1, F.lit(1))


def _replaced(e: Column) -> Column:
    """The surrogate of an entity's replaced part, character by character."""

    def character(c: Column) -> Column:
        own, rank, seed = c["own"], c["rank"], e["seed"]
        new = F.when(own.rlike("[1-9]"), _pick(DIGITS, seed, rank)).when(own == "0", _pick("0" + DIGITS, seed, rank))
        new = new.when((e["kind"] == "name") & ~F.substring(e["middle"], c["place"] + 1, F.lit(1)).rlike(r"\p{L}"), own)
        new = new.when(e["hexadecimal"], _pick("abcdef", seed, rank))
        for letters in LETTERS:
            new = new.when(F.lit(letters).contains(own), _pick(letters, seed, rank))
        for script, letters in SCRIPTS.items():
            new = new.when(own.rlike(script), _pick(letters, seed, rank))
        return new.otherwise(own)

    def placed(place: Column) -> Column:
        # Counted without punctuation, so that spacing doesn't change the surrogate.
        rank = F.length(F.regexp_replace(F.substring(e["middle"], F.lit(1), place), r"[^\p{L}\p{N}]", ""))
        return F.struct(place.alias("place"), F.substring(e["middle"], place, F.lit(1)).alias("own"), rank.alias("rank"))

    places = F.when(F.length(e["middle"]) > 0, F.sequence(F.lit(1), F.length(e["middle"]))).otherwise(F.array().cast("array<int>"))
    drawn = F.array_join(F.transform(F.transform(places, placed), character), "")

    # Longer surrogates grow behind their first character, by digits if they have no letters.
    def added(place: Column) -> Column:
        return F.when(e["middle"].rlike(r"\p{L}"), _pick(LETTERS[1], e["seed"], -place)).otherwise(_pick(DIGITS, e["seed"], -place))

    more = F.array_join(F.transform(F.sequence(F.lit(1), F.floor(e["attempt"] / DRAWS_PER_LENGTH).cast("int")), added), "")
    grows = (e["attempt"] >= DRAWS_PER_LENGTH) & (e["kind"] != "card")
    return _bound(
        lambda d: F.when(grows, F.concat(F.substring(d["drawn"], F.lit(1), F.lit(1)), more, F.substring(d["drawn"], F.lit(2), F.length(d["drawn"])))).otherwise(d["drawn"]),
        drawn=drawn,
    )


def _address(e: Column) -> Column:
    """An IPv4 address with parts as long as the entity's, or of any length once those may be taken."""

    def octet(own: Column, place: Column) -> Column:
        low = F.when(F.length(own) == 1, 1).when(F.length(own) == 2, 10).otherwise(100)
        span = F.when(F.length(own) == 1, 9).when(F.length(own) == 2, 90).otherwise(155)
        as_long = low + _draw(e["seed"], place, span)
        return F.when(e["attempt"] < DRAWS_PER_LENGTH, as_long).otherwise(1 + _draw(e["seed"], place, 254)).cast("string")

    return F.array_join(F.transform(F.split(e["entity"], r"\."), octet), ".")


def _passes(card: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(card, r"\D", ""))


def _with_check_digit(card: Column) -> Column:
    body = F.substring(card, F.lit(1), F.length(card) - 1)
    endings = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda digit: F.concat(body, digit.cast("string")))
    return F.get(F.filter(endings, _passes), F.lit(0))


def surrogate(entity: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The ``attempt``-th surrogate of an entity under a secret key."""

    def drawn(e: Column) -> Column:
        whole = F.concat(e["head"], _replaced(e), e["tail"])
        card = (e["kind"] == "card") & _passes(e["entity"])
        return F.when(e["kind"] == "ip", _address(e)).when(card, _bound(lambda w: _with_check_digit(w["card"]), card=whole)).otherwise(whole)

    def seeded(e: Column) -> Column:
        seed = F.sha2(F.concat_ws("\x1f", F.lit(key), e["kind"], _same_for_all(e["middle"], e["kind"]), e["attempt"].cast("string")), 256)
        hexadecimal = (e["kind"] == "secret") & e["middle"].rlike("^[0-9a-f]+$")
        kept = {name: e[name] for name in ("entity", "kind", "attempt", "head", "middle", "tail")}
        return _bound(drawn, seed=seed, hexadecimal=hexadecimal, **kept)

    parts = {name: _part(entity, kind, group) for group, name in enumerate(("head", "middle", "tail"), 1)}
    return _bound(seeded, entity=entity, kind=kind, attempt=attempt, **parts)


def _redrawn(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, identity, attempt)`` of the entities whose first surrogate collides.

    ``entities`` has one row per kind and identity, with a mention.  Each round
    checks all surrogates against each other and against all real entities;
    of several entities with one surrogate the first keeps it.
    """
    current = entities.withColumn("attempt", F.lit(0))
    real = entities.select("kind", F.col("identity").alias("_new"), F.lit(True).alias("_real"))
    while True:
        drawn = current.withColumn("_drawn", surrogate(F.col("mention"), F.col("kind"), F.col("attempt"), key))
        same = Window.partitionBy("kind", "_new").orderBy("attempt", "identity")
        drawn = drawn.withColumn("_new", identity(F.col("_drawn"), F.col("kind")))
        checked = drawn.withColumn("_turn", F.row_number().over(same)).join(real, ["kind", "_new"], "left")
        collides = (F.col("_turn") > 1) | F.col("_real").isNotNull()
        checked = written(checked.select("kind", "identity", "mention", "attempt", collides.alias("again")), "surrogates")
        if checked.where("again").isEmpty():
            return checked.where("attempt > 0").select("kind", "identity", "attempt")
        current = checked.select("kind", "identity", "mention", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def pseudonymised(documents: DataFrame, key: str) -> DataFrame:
    """``(doc_id, text, replaced)``: every text with surrogates for its personal data, and how many were put in.

    NULL texts stay NULL with 0 replaced, texts without personal data stay as they are, and
    repeated rows are treated alike.  The same key always gives the same surrogates.
    """
    hinted = F.col("text").rlike(HINTS[0]) | F.col("text").rlike(HINTS[1])
    entities = F.when(hinted, F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
    found = documents.select(F.col("doc_id").cast("long"), "text", entities.alias("entities"))
    mentions = found.select("doc_id", F.explode(F.array_distinct("entities")).alias("mention"))
    mentions = mentions.withColumn("kind", kind_of(F.col("mention")))
    mentions = written(mentions.withColumn("identity", identity(F.col("mention"), F.col("kind"))), "mentions")
    redrawn = _redrawn(mentions.groupBy("kind", "identity").agg(F.min("mention").alias("mention")), key)
    # Only documents with an entity that had to draw again need to know its attempt.
    attempts = (
        mentions.join(redrawn, ["kind", "identity"])
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.map_from_entries(F.collect_set(F.struct("mention", "attempt"))).alias("_attempts"))
    )
    attempts = written(attempts, "attempts")

    known = F.transform("entities", lambda m: F.struct(m.alias("mention"), kind_of(m).alias("kind")))

    def replacement(entity: Column) -> Column:
        attempt = F.coalesce(F.col("_attempts")[entity["mention"]], F.lit(0))
        return surrogate(entity["mention"], entity["kind"], attempt, key)

    gaps = F.split("text", ENTITY, -1)
    pieces = F.zip_with(gaps, F.transform(known, replacement), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    count = F.coalesce(F.size("entities"), F.lit(0))
    return found.join(attempts, F.col("doc_id") == F.col("_doc"), "left").select(
        "doc_id", F.when(F.size("entities") > 0, F.array_join(pieces, "")).otherwise(F.col("text")).alias("text"), count.alias("replaced")
    )


def pseudonymised_documents(spark: SparkSession, root: str, key: str) -> DataFrame:
    """All documents with surrogates for personal data, drawn with the secret ``key``."""
    return pseudonymised(read_table(spark, root, "documents"), key)
