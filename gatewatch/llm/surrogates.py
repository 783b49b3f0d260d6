"""Personal data replaced by keyed surrogates.

Detected entities keep their kind and look: a phone number becomes another
number in the same layout, a woman's name another woman's name in the same
script.  A secret key decides which, so the same entity gets the same
surrogate in every document, and nobody without the key can tell the
original.  A table of all entities is checked for collisions: no two
entities share a surrogate, and none is given one that really occurs.
Names are settled word by word, so a surname stays the same with and without
a first name, and no other name has it.  Only DataFrame functions are used.

A name is detected by the title before it.  Wherever else its words stand in
the same document in the same spelling, they are replaced too, even where they
mean something else.  Not detected are names that a document never gives a
title, names repeated in other capitals or inflected, third and later words of
a name and what follows a hyphen or apostrophe in it, postal addresses, and
phone numbers in other layouts than those below, such as local ones without an
area code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.session import saved

WOMAN = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Dra|Госпожа|г-жа)"
MAN = r"(?:Mr|Herr|Monsieur|Señor|Sr|Господин|г-н)"
ANYONE = r"(?:Dr|Doctor|Prof|Professor|Доктор|д-р|Профессор|проф)"
TITLE = rf"(?:{WOMAN}|{MAN}|{ANYONE})"
#: A name after one title or several, as in "Frau Dr. Berg".
NAMED = rf"\.? (?:{TITLE}\.? )*+\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?"
#: Kinds of entity and what they look like; where several fit, the first counts.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "secret": r"(?<![\p{L}\p{N}])(?:(?:sk|pk|ghp|AKIA)[_-]?[A-Za-z0-9]{16,}|[0-9a-fA-F]{32,})(?![\p{L}\p{N}])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "account": r"(?<![\d+])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?)(?!\d)",
    # International; three, three and four digits; French; other national ones, which begin with 0.
    "phone": r"(?<![\d\p{L}])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
             r"|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0[1-9](?:[ .-]?\d\d){4}"
             r"|(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-])(?:\d{3,4}[ -]\d{3,4}|\d{5,8}))(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
#: Whose names they are, by the first title.
PERSONS = {"woman": WOMAN, "man": MAN, "person": ANYONE}
#: Any entity.  Most places in a text lie inside a word or between two, where none begins, so what
#: an entity can begin with is tested once before all kinds are tried: a word, or a digit or sign.
AT_WORD = rf"{PATTERNS['email']}|{PATTERNS['secret']}|(?<!\p{{L}}){TITLE}{NAMED}"
ANY = rf"(?<!\p{{L}})(?=\p{{L}})(?:{AT_WORD})|(?=[\p{{N}}._%+(-])(?:{'|'.join(PATTERNS.values())})"
PATTERNS |= {kind: rf"(?<!\p{{L}}){title}{NAMED}" for kind, title in PERSONS.items()}
#: Kinds of words in names.
FIRST_WOMAN, FIRST, SURNAME = "first name of a woman", "first name", "surname"
#: What precedes the part of an entity that is replaced: a country code or titles.
KEPT = rf"^(?:\+\d{{1,3}}(?=\D)|(?:{TITLE}\.? )+)?"


def _kind(value: Column) -> Column:
    """Found by what the whole entity looks like; a look-behind holds at its start."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _entity(value: Column) -> Column:
    """The kind of a mention and what identifies it, however it is written."""
    kind = _kind(value)
    kept = F.regexp_extract(value, KEPT, 0)
    rest = F.substr(value, F.length(kept) + 1)
    core = (F.when(kind.isin("account", "phone", "social"), F.concat(kept, F.lit("|"), F.regexp_replace(rest, r"\D", "")))
            .when(kind == "email", F.lower(value)).when(kind.isin(*PERSONS), rest).otherwise(value))
    return F.struct(kind.alias("kind"), core.alias("core"))


def _draw(key: str, *parts: Column) -> Column:
    """A number below 2^32 that only the key's holder can foresee."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _pick(choices: str, number: Column) -> Column:
    return F.substr(F.lit(choices), (number % len(choices) + 1).cast("int"), F.lit(1))


def _surrogate(key: str) -> Column:
    """A candidate for the row's ``kind, core, attempt``."""
    kind, core, attempt = F.col("kind"), F.col("core"), F.col("attempt")

    def scrambled(text: Column, letters: str) -> Column:
        swap = lambda c, i: (F.when(c.rlike(r"\d"), _pick("0123456789", _draw(key, core, attempt, i)))
                             .when(c.rlike(r"\p{Lu}"), _pick(letters.upper(), _draw(key, core, attempt, i)))
                             .when(c.rlike(r"\p{L}"), _pick(letters, _draw(key, core, attempt, i))).otherwise(c))
        return F.array_join(F.transform(F.split(text, ""), swap), "")

    def name(word: Column) -> Column:
        part = lambda i, latin, cyrillic: F.when(word.rlike(r"\p{IsCyrillic}"), _pick(cyrillic, _draw(key, word, attempt, i))
                                                 ).otherwise(_pick(latin, _draw(key, word, attempt, i)))
        syllables = F.transform(F.sequence(F.lit(1), 2 + F.least(attempt, F.lit(6))), lambda i: F.concat(
            part(2 * i, "bdfgklmnprstvz", "бдфгклмнпрствз"), part(2 * i + 1, "aeiou", "аеиоу")))
        last = F.when(kind == FIRST_WOMAN, part(F.lit(0), "a", "а")).otherwise(part(F.lit(0), "nrst", "нрст"))
        return F.initcap(F.concat(F.array_join(syllables, ""), last))

    octets = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (1 + _draw(key, core, attempt, i) % 223).cast("string"))
    kept = F.regexp_extract(core, r"^[^|]*\|", 0)
    local = scrambled(F.substring_index(core, "@", 1), "abcdefghijklmnopqrstuvwxyz")
    longer = F.when(attempt > 3, attempt.cast("string")).otherwise("")  # short ones can run out
    domain = F.element_at(F.array(*map(F.lit, ("@example.com", "@example.net", "@example.org"))),
                          (1 + _draw(key, core, attempt) % 3).cast("int"))
    return (F.when(kind == "email", F.concat(local, longer, domain))
            .when(kind == "address", F.array_join(octets, "."))
            .when(kind == "secret", scrambled(core, "abcdef"))
            .when(kind.isin(FIRST_WOMAN, FIRST, SURNAME), name(core))
            .otherwise(F.concat(kept, scrambled(F.substr(core, F.length(kept) + 1), "a"))))


def _parts(entity: Column) -> Column:
    """What gets surrogates of its own: the entity, or the words of a name."""
    words = F.split(entity["core"], " ")
    # A full name has its surname last; a single word after a title is a surname.
    kind = lambda i: F.when(i == F.size(words) - 1, SURNAME).when(entity["kind"] == "woman", FIRST_WOMAN).otherwise(FIRST)
    names = F.transform(words, lambda word, i: F.struct(kind(i).alias("kind"), word.alias("core")))
    return F.when(entity["kind"].isin(*PERSONS), names).otherwise(F.array(entity))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``kind, core, surrogate`` of each distinct entity; surrogates are distinct and none is an entity.

    Words of names are told apart from all others, whatever their kind.
    """
    family = F.when(F.col("kind").isin(FIRST_WOMAN, FIRST, SURNAME), "name").otherwise(F.col("kind")).alias("family")
    known = saved(entities.select("kind", "core", family).distinct(), "entities")
    table = known.withColumn("attempt", F.lit(0))
    while True:
        same = Window.partitionBy("family", "surrogate").orderBy("attempt", "core", "kind")
        real = known.select("family", F.col("core").alias("surrogate"), F.lit(True).alias("real")).distinct()
        table = saved(table.withColumn("surrogate", _surrogate(key)).withColumn("place", F.row_number().over(same))
                      .join(real, ["family", "surrogate"], "left"), "surrogates")
        taken = (F.col("place") > 1) | F.col("real").isNotNull()
        if table.where(taken).isEmpty():
            return table.select("kind", "core", "surrogate")
        table = table.select("kind", "core", "family", (F.col("attempt") + taken.cast("int")).alias("attempt"))


def _written(value: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate in the layout of the mention it replaces."""
    kept = F.regexp_extract(value, KEPT, 0)
    rest = F.substr(value, F.length(kept) + 1)
    digits = F.substring_index(surrogate, "|", -1)
    fill = lambda c, i: F.when(c.rlike(r"\d"), F.substr(
        digits, F.length(F.regexp_replace(F.substr(rest, F.lit(1), i + 1), r"\D", "")), F.lit(1))).otherwise(c)
    return (F.when(entity["kind"].isin("account", "phone", "social"),
                   F.concat(kept, F.array_join(F.transform(F.split(rest, ""), fill), "")))
            .when(entity["kind"].isin(*PERSONS), F.concat(kept, surrogate)).otherwise(surrogate))


def _name_words(column: str) -> Column:
    """The words of all names in a document's entities, or of their surrogates."""
    persons = F.filter(F.arrays_zip("_entities", "_surrogates"), lambda e: e["_entities"]["kind"].isin(*PERSONS))
    full = (lambda e: e["_entities"]["core"]) if column == "_entities" else (lambda e: e["_surrogates"])
    return F.flatten(F.transform(persons, lambda e: F.split(full(e), " ")))


def _without_names(gap: Column) -> Column:
    """Text between entities, the document's names in it replaced word by word."""
    words = F.split(gap, r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})", -1)
    swap = lambda word: F.coalesce(F.get("_new_names", F.array_position("_names", word).cast("int") - 1), word)
    return F.when(F.size("_names") > 0, F.array_join(F.transform(words, swap), "")).otherwise(gap)


def with_surrogates(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with every detected entity in the text replaced, and their number in ``n_entities``.

    Names repeated without a title are replaced but not counted.

    Texts without entities, null ones included, stay as they are.  All other
    columns are kept; an existing ``n_entities`` is replaced.
    """
    # The row travels as one column, so that no name of its own can clash.
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_column).alias("_text"))
    text = F.col("_text")
    mentions = F.coalesce(F.regexp_extract_all(text, F.lit(f"({ANY})"), 1), F.array().cast("array<string>"))
    marked = rows.withColumn("_mentions", mentions)
    private = marked.where(F.size("_mentions") > 0)
    # Replacements are looked up by a document's list of entities: the table of
    # lists is small, and the documents themselves are joined once.
    listed = private.select(F.transform("_mentions", _entity).alias("_entities")).distinct()
    listed = saved(listed.withColumn("list", F.monotonically_increasing_id()), "entity-lists")
    each = (listed.select("list", F.posexplode("_entities").alias("place", "entity"))
            .select("list", "place", F.posexplode(_parts(F.col("entity"))).alias("word", "part")).select("list", "place", "word", "part.*"))
    in_order = lambda column: F.array_sort(F.collect_list(F.struct(column, "surrogate")))["surrogate"]
    found = (each.join(surrogate_table(each, key), ["kind", "core"])
             .groupBy("list", "place").agg(F.array_join(in_order("word"), " ").alias("surrogate"))
             .groupBy("list").agg(in_order("place").alias("_surrogates")))
    found = listed.join(found, "list").drop("list").withColumns({"_names": _name_words("_entities")})
    found = found.withColumn("_new_names", _name_words("_surrogates"))
    between = F.split(text, ANY, -1)
    written = F.transform(F.col("_mentions"), lambda value, i: _written(
        value, F.get("_entities", i), F.get("_surrogates", i)))
    joined = F.array_join(F.zip_with(between, F.concat(written, F.array(F.lit(""))), lambda gap, new: F.concat(_without_names(gap), new)), "")
    replaced = private.withColumn("_entities", F.transform("_mentions", _entity)).join(found, "_entities").withColumn("_text", joined)
    columns = [F.col("_text").alias(c) if c == text_column else F.col("_row")[c].alias(c) for c in docs.columns if c != "n_entities"]
    return marked.where(F.size("_mentions") == 0).select(*columns, F.lit(0).alias("n_entities")).unionByName(
        replaced.select(*columns, F.size("_mentions").alias("n_entities")))
