"""Keyed surrogates for personal data: the same entity gets the same stand-in everywhere.

All steps are DataFrame operations. Detected are e-mail addresses, telephone numbers, card
and social security numbers, IP addresses, and names after a form of address, a title or a usual
given name, with every other mention of these names in the same text. Names that are also
ordinary words ("Will", "May") are replaced only in such a place. Single initials stay. A stand-in is
drawn character by character from a keyed hash and keeps the shape of what it replaces:
digits stay digits, letters stay letters of their script (Latin, Cyrillic or Greek; others become
Latin) and case, and the layout of a number stays. Names take an ending that fits the gender of the form of address. Mail domains end in
``.example``, which nobody can own.

An entity is its normal form: the digits of a number (without the country code 1), the lower-case
letters of a name or an address, so differently written mentions keep referring to the same person. Stand-ins are
checked against each other and against all real entities; where two meet, all but one are
drawn again until all are distinct.

Who knows the key can test guesses against stand-ins. It comes from the caller or the environment
variable ``SURROGATE_KEY``; without either, each run draws its own and stand-ins differ between runs.
Spark's query plans and event logs hold it.

Null texts stay null. All rows are kept, repeated ids and null ids too.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import documents, keep

FEMALE = "Mrs|Ms|Miss|Madam|Lady|Dame|Frau|Mme|Madame|Mlle|Señora|Sra|Doña|Госпожа"
MALE = "Mr|Mister|Sir|Lord|Herrn?|Monsieur|Señor|Sr|Don|Господин"
TITLE = rf"(?:{FEMALE}|{MALE}|Dr|Doctor|Prof|Professor|Professeur|Profesora?|Doctora?|Dra|Rev|Доктор|Профессор)(?!\p{{L}})"
NAME = rf"(?!{TITLE})\p{{Lu}}(?:\p{{L}}|['’-](?!s(?!\p{{L}}))(?=\p{{L}}))+"
# usual given names that are hardly ever anything else
GIVEN_FEMALE = ("Alice|Amy|Andrea|Angela|Anna|Anne|Barbara|Carmen|Carol|Catherine|Christina|Claudia|Deborah|Diana|Elena|Elizabeth|Emily|Emma|Eva|"
                "Hannah|Helen|Ingrid|Isabel|Jane|Jennifer|Jessica|Julia|Karen|Katherine|Laura|Linda|Lisa|Lucia|Margaret|Maria|Marie|Martha|Mary|"
                "Michelle|Monica|Nancy|Natalia|Nicole|Olga|Olivia|Patricia|Petra|Rachel|Rebecca|Sandra|Sarah|Sofia|Sophie|Susan|Teresa|Ursula")
GIVEN_MALE = ("Adam|Alexander|Andrew|Anthony|Antonio|Benjamin|Boris|Brian|Carlos|Charles|Daniel|David|Dieter|Dmitri|Edward|Eric|Fernando|George|"
              "Hans|Henry|Ivan|Jacques|James|Jean|John|José|Joseph|Juan|Jürgen|Kevin|Klaus|Luis|Matthew|Michael|Nicolas|Patrick|Paul|Pedro|Peter|"
              "Philip|Pierre|Richard|Robert|Samuel|Sergei|Stefan|Stephen|Thomas|Timothy|Vladimir|William|Wolfgang")
# names that are also ordinary words, which often begin a sentence or a date
ORDINARY = ("april art august bill black bright brown bush christian cook day dean faith field fisher frank good grace gray green guy hall hill "
            "holiday hope hunter jack joy june king lake little long love march mark may moon new old park pat price rich rob rose sharp short "
            "small star stone strong sue summer swift white will winter wise wood woods young")
# titles, initials and particles, then a name; more of these may follow
PART = rf"(?:\p{{Lu}}\. ?|(?:van|von|der|den|de|del|della|di|da|du|la|le|zu|bin|al) )*+{NAME}"
PERSON = rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{TITLE}\.? )+|(?:{GIVEN_FEMALE}|{GIVEN_MALE}) ){PART}(?: {PART})*"
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "card": r"(?<![\p{N}.-])\d{4}(?:[ -]?\d{4}){3}(?![\p{N}-])",
    "ip": r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{N}]|\.\p{N})",
    "social": r"(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{N}-])",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|(?<![\p{N}.-])\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\p{N})|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\p{N})",
}
NUMBERS = "|".join(f"(?:{KINDS[k]})" for k in ("card", "ip", "social", "phone"))
# a look at the next character spares most positions the longer patterns
ENTITY = rf"{KINDS['email']}|(?=[+(\d])(?:{NUMBERS})"
# letters by script: first small consonants, then small vowels, in turn
SCRIPTS = {"a-zß-öø-ÿ": ("bcdfglmnprstvz", "aeiou"), "а-яё": ("бвгдзклмнпрст", "аеиоу"), "α-ωά-ώ": ("βγδζκλμνπρστ", "αεηιο")}


def kind(match):
    """Which of ``KINDS`` a detected text is, or a name."""
    out = F.when(match.contains("@"), "email").when(match.rlike(r"^\d+(\.\d+){3}$"), "ip").when(match.rlike(r"^\d{3}-\d{2}-\d{4}$"), "social")
    out = out.when(match.rlike(r"^\d[\d -]+$") & (F.length(F.regexp_replace(match, r"\D", "")) == 16), "card")
    return out.when(match.rlike(r"\d"), "phone").otherwise("name")


def normal(kind_, match):
    """What all mentions of one entity have in common."""
    digits = F.regexp_replace(match, r"\D", "")
    digits = F.when((kind_ == "phone") & digits.rlike(r"^1\d{10}$"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(kind_.isin("name", "email", "ip"), F.lower(match)).otherwise(digits)


def names_in(persons):
    """The names in an array of ``PERSON`` matches."""
    return F.array_distinct(F.flatten(F.transform(persons, lambda p: F.regexp_extract_all(p, F.lit(rf"(?<!\p{{L}})({NAME})"), 1))))


def entity_pattern(persons, names):
    """``ENTITY`` and the given names, also in capitals, wherever they stand as words; names that are
    ordinary words only where they follow what comes before them in one of ``persons``."""
    ordinary = lambda n: F.array_contains(F.split(F.lit(ORDINARY), " "), F.lower(n))
    written = F.flatten(F.transform(F.filter(names, lambda n: ~ordinary(n)), lambda n: F.array(n, F.upper(n), F.initcap(F.lower(n)))))
    before = lambda p, n: F.call_function("regexp_extract", p, F.concat(F.lit(r"^(.*?(?<!\p{L}))"), n, F.lit(r"(?!\p{L})")), F.lit(1))
    placed = F.flatten(F.transform(F.array_distinct(persons), lambda p: F.transform(
        F.filter(names_in(F.array(p)), ordinary), lambda n: F.concat(F.lit(r"(?<=\Q"), before(p, n), F.lit(r"\E)"), n))))
    # in falling order a name comes before its own beginning
    any_name = F.array_join(F.concat(F.array_distinct(placed), F.sort_array(F.array_distinct(written), asc=False)), "|")
    return F.when(F.size(names) > 0, F.concat(F.lit(rf"{ENTITY}|(?=\p{{Lu}})(?<!\p{{L}})(?:"), any_name, F.lit(r")(?!\p{L})"))).otherwise(ENTITY)


def drawn_number(key: str, seed: str) -> str:
    """SQL: a number from 0 to 2^32 - 1 that only the key's holder can tell from the columns ``seed``."""
    inner = f"sha2(concat_ws('|', {_quoted(key)}, {seed}), 256)"
    return f"cast(conv(substr(sha2(concat({_quoted(key)}, {inner}), 256), 1, 8), 16, 10) as bigint)"


def draw(entity: str, key: str, seed: str, ending: str = "''") -> str:
    """SQL: the lower-case text ``entity`` with letters and digits replaced by drawn ones."""
    number = drawn_number(key, f"{seed}, i")
    pick = lambda letters: f"substr('{letters}', cast({number} % {len(letters)} as int) + 1, 1)"
    cases = "".join(f" when c rlike '[{chars}]' then if(i % 2 = 0, {pick(c)}, {pick(v)})" for chars, (c, v) in SCRIPTS.items())
    other = rf"when c rlike '\\p{{L}}' then {pick('bcdfglmnprst')}"
    drawn = f"case when c rlike '[0-9]' then cast({number} % 10 as string){cases} {other} else c end"
    return f"concat(array_join(transform(split({entity}, ''), (c, i) -> {drawn}), ''), {ending})"


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """kind, entity, surrogate for ``entities`` (kind, entity, gender: f, m or null), all distinct."""
    spark, settled, attempt = entities.sparkSession, None, 0
    pending = entities
    host = "substring_index(entity, '@', -1)"
    while attempt == 0 or not pending.isEmpty():
        # after some attempts the shape is too small for all its entities, so it grows
        seed, more, digits = f"kind, entity, {attempt}", f"'{'na' * (attempt // 6)}'", f"'{'0' * (attempt // 12)}'"
        ending = f"concat({more}, case gender when 'f' then if(entity rlike '[а-я]', 'а', 'a') when 'm' then if(entity rlike '[а-я]', 'н', 'n') else '' end)"
        ip = ", '.', ".join(f"cast({drawn_number(key, f'{seed}, {i}')} % 254 + 1 as string)" for i in range(4))
        drawn = F.expr(f"""case kind when 'ip' then concat({ip})
            when 'email' then concat({draw("substring_index(entity, '@', 1)", key, seed, more)}, '@', {draw("substring_index(" + host + ", '.', 1)", key, seed + ", 'host'")}, '.example')
            when 'name' then {draw("entity", key, seed, ending)} else {draw("entity", key, seed, digits)} end""")
        tried = keep(pending.withColumn("surrogate", drawn), "surrogates-tried")
        good = tried.join(tried.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")), ["kind", "surrogate", "entity"])
        good = good.join(entities.select("kind", F.col("entity").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        if settled is not None:
            good = good.join(settled.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        good = keep(good.select("kind", "entity", "gender", "surrogate"), "surrogates-settled")
        pending = keep(tried.drop("surrogate").join(good, ["kind", "entity"], "left_anti"), "surrogates-pending")
        settled = good if settled is None else settled.union(good)
        attempt += 1
    return settled.select("kind", "entity", "surrogate")


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# a number's stand-in takes the layout of the mention, with a country code before it and what is left of it after it
DIGITS = "length(regexp_replace({}, '[^0-9]', ''))"
CODE = f"greatest(0, {DIGITS.format('found')} - length(surrogate))"
# a name's takes its capital letters
RENDER = rf"""case when kind in ('email', 'ip') then surrogate
    when kind = 'name' then if(found = upper(found), upper(surrogate), initcap(surrogate))
    else concat(array_join(transform(split(found, ''), (c, i) -> if(c rlike '[0-9]' and {DIGITS.format('substr(found, 1, i + 1)')} > {CODE},
        substr(surrogate, {DIGITS.format('substr(found, 1, i + 1)')} - {CODE}, 1), c)), ''), substr(surrogate, {DIGITS.format('found')} + 1)) end"""


def replace_entities(docs: DataFrame, key: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_replaced and text with all detected entities replaced, for every row of ``docs``."""
    key = key or os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    rows = rows.withColumn("persons", F.regexp_extract_all("text", F.lit(f"({PERSON})"), 1))
    rows = rows.withColumn("names", names_in(F.col("persons")))
    rows = rows.withColumn("found", F.regexp_extract_all("text", F.concat(F.lit("("), entity_pattern(F.col("persons"), F.col("names")), F.lit(")")), 1))
    rows = keep(rows, "entities-found")
    some = rows.where(F.size("found") > 0).withColumn("text_hash", F.xxhash64("text"))
    # each mention once for each text; the same text has the same mentions whatever its id
    mentions = some.select("text_hash", F.explode_outer(F.array_distinct("found")).alias("found")).distinct()
    mentions = mentions.withColumn("kind", kind(F.col("found"))).withColumn("entity", normal(F.col("kind"), F.col("found")))
    mentions = keep(mentions, "mentions")
    # the name next to the form of address tells the gender
    gender = F.when(F.col("person").rlike(rf"^(?:{FEMALE}|{GIVEN_FEMALE})(?!\p{{L}})"), "f").when(F.col("person").rlike(rf"^(?:{MALE}|{GIVEN_MALE})(?!\p{{L}})"), "m")
    persons = some.select(F.explode("persons").alias("person")).distinct()
    genders = persons.select(F.lower(names_in(F.array("person"))[0]).alias("entity"), gender.alias("gender")).groupBy("entity")
    genders = genders.agg(F.when(F.min("gender") == F.max("gender"), F.min("gender")).alias("gender")).withColumn("kind", F.lit("name"))
    entities = keep(mentions.select("kind", "entity").distinct().join(genders, ["kind", "entity"], "left"), "entities")
    named = mentions.join(surrogates(entities, key), ["kind", "entity"]).withColumn("standin", F.expr(RENDER))
    maps = named.groupBy("text_hash").agg(F.map_from_entries(F.collect_list(F.struct("found", "standin"))).alias("standins"))
    pieces = F.split("text", entity_pattern(F.col("persons"), F.col("names")), -1)
    text = F.expr("array_join(transform(pieces, (p, i) -> concat(p, coalesce(standins[get(found, i)], ''))), '')")
    changed = (some.join(maps, "text_hash").withColumn("pieces", pieces)
               .select("doc_id", F.size("found").alias("n_replaced"), text.alias("text")))
    same = rows.where(F.coalesce(F.size("found"), F.lit(0)) <= 0).select("doc_id", F.lit(0).alias("n_replaced"), "text")
    return changed.union(same)


def surrogate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table with personal data replaced; see ``replace_entities``."""
    return replace_entities(documents(spark, folder))
