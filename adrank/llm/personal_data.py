"""Personal data replaced by surrogates that look and behave like the original.

E-mail and IP addresses, phone and card numbers, and names after a form of
address are found by patterns. Each distinct entity gets one surrogate for the
whole corpus, derived from a secret key, so that repeated mentions still refer
to the same person or account. Surrogates keep the type and format: digits
stay digits, punctuation stays, card numbers keep the outcome of their check
digit, names keep gender and script.

Given names and surnames are entities of their own, so "Mr. John Smith" and "Mr.
Smith" keep a surname in common. In a text with such a name, its parts are also
replaced where they stand without a form of address, unless the words beside them
show an ordinary word ("in May", "Will you"). Of two words after a form of
address, the first is taken for the given name.

Two entities never share a surrogate, and no surrogate equals an entity of the
corpus: where that happens, the later entity is derived anew until it is free.
Names and the local parts of addresses grow with each attempt, so they never run out.

Only SQL functions are used. Texts without entities are passed through; those
with some are joined with their surrogates. Null texts stay null, repeated rows
are all replaced, and other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adrank.llm.tables import read, stored

#: Forms of address by gender; the name after them keeps gender and script.
FEMALE_TITLES = ("Mrs.", "Ms.", "Miss", "Frau", "Señora", "Sra.", "Madame", "Mme", "госпожа")
MALE_TITLES = ("Mr.", "Herr", "Señor", "Sr.", "Monsieur", "господин")
#: Endings of given names by script and gender.
GIVEN_ENDINGS = {
    ("latin", "f"): ("a", "ia", "ina", "ella"),
    ("latin", "m"): ("an", "en", "o", "ert"),
    ("cyrillic", "f"): ("а", "ия", "ина", "ея"),
    ("cyrillic", "m"): ("ан", "ей", "им", "ор"),
}
#: Syllables that names are made of.
SYLLABLES = {
    "latin": ("bar", "bel", "cor", "dan", "fel", "gor", "hal", "kel", "lan", "mar", "nor", "per", "ran", "sol", "tor", "val"),
    "cyrillic": ("бар", "вел", "гор", "дан", "зор", "кор", "лан", "мар", "нор", "пар", "ран", "сол", "тар", "фел", "хол", "чер"),
}

#: A capitalised word, without the s of a genitive.
NAME = r"\p{Lu}(?:\p{L}|['-](?=\p{L})(?!s(?!\p{L})))+"
TITLES = "|".join(t.replace(".", r"\.") for t in FEMALE_TITLES + MALE_TITLES)
#: Words before which, or after which, a capitalised word is an ordinary one: "in May", "Will you".
NOT_AFTER = "in|since|until|last|next|the|im|seit|der|die|das|den|dem|en|el|la|le|les"
NOT_BEFORE = "I|you|he|she|it|we|they|there|the|ich|du|er|sie|es|wir|ihr"
MENTION = rf"(?<![\p{{L}}\p{{N}}])(?<!(?:^|\P{{L}})(?i:{NOT_AFTER}) )(?>{NAME})(?! (?:{NOT_BEFORE})(?!\p{{L}}))"
#: Kinds of the parts of names, which are written as kind/part.
GIVEN_F, GIVEN_M, SURNAME = "given_f", "given_m", "surname"
ENTITIES_PER_TASK = 4000

#: Kinds of entities in order of precedence.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9A-Za-z])",
    "name": rf"(?<!\p{{L}})(?:{TITLES}) {NAME}(?: {NAME})?",
}
#: Any entity. None starts inside a word, which spares most places of a text all further tests.
ENTITY = rf"(?<![0-9A-Za-z])(?:{'|'.join(KINDS.values())})"


def draws(seed: Column, n: int) -> Column:
    """``n`` numbers from 0 to 65535 that only the seed decides."""
    stream = F.concat(*[F.sha2(F.concat(seed, F.lit(f"/{part}")), 256) for part in range(-(-n // 16))])
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.conv(F.substring(stream, i * 4 + 1, F.lit(4)), 16, 10).cast("int"))


def luhn(number: Column) -> Column:
    """The sum of digits, every second doubled from the right, modulo 10; other characters don't count."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int")))
    return F.aggregate(F.transform(digits, value), F.lit(0), lambda a, b: a + b) % 10


def reformed(value: Column, stream: Column, keep: str | None = None) -> Column:
    """Each digit and letter of ``value`` replaced by one of its kind that ``stream`` picks; a prefix that matches ``keep`` stays."""
    lower, upper = F.lit("abcdefghijklmnopqrstuvwxyz"), F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    fixed = F.length(F.regexp_extract(value, keep, 0)) if keep else F.lit(0)

    def swapped(c: Column, i: Column) -> Column:
        draw = F.get(stream, i % 64)
        letter = lambda letters: F.substring(letters, draw % 26 + 1, F.lit(1))
        return F.when(i < fixed, c).when(c.rlike("[0-9]"), (draw % 10).cast("string")).when(c.rlike("[a-z]"), letter(lower)).when(c.rlike("[A-Z]"), letter(upper)).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), swapped), "")


def with_surrogate(entities: DataFrame, attempt: int, key: str) -> DataFrame:
    """``entities`` (kind, value) plus ``surrogate``, which the key, the entity and the attempt decide."""
    host = F.substring_index("value", "@", -1)
    own, shared = F.concat_ws("/", F.lit(key), "kind", "value", F.lit(attempt)), F.concat_ws("/", F.lit(key), host)
    # Drawn in a step of their own, as each character of a surrogate looks its number up.
    # A stored table of entities is small for the work it takes, so its files alone would make few tasks.
    dealt = entities.repartition(entities.count() // ENTITIES_PER_TASK + 1)
    drawn = dealt.select("*", draws(own, 64).alias("_own"), draws(shared, 64).alias("_host"))
    return drawn.select(*entities.columns, surrogate(F.col("kind"), F.col("value"), F.col("_own"), F.col("_host"), attempt).alias("surrogate"))


def surrogate(kind: Column, value: Column, draw: Column, host_draw: Column, attempt: int) -> Column:
    """What stands for an entity, given its own numbers and those of its mail host."""
    at = lambda items, i: F.get(F.array(*map(F.lit, items)), F.get(draw, F.lit(i)) % len(items))

    host = F.substring_index(value, "@", -1)
    domain = F.concat(reformed(F.substring_index(host, ".", 1), host_draw), F.lit(".example.org"))
    email = F.concat(reformed(F.concat(F.substring_index(value, "@", 1), F.lit("x" * attempt)), draw), F.lit("@"), domain)
    ip = F.concat_ws(".", *[(F.get(draw, F.lit(i)) % 254 + 1).cast("string") for i in range(4)])
    number = reformed(value, draw)
    wanted = (F.right(number, F.lit(1)).cast("int") + luhn(value) - luhn(number) + 10) % 10
    card = F.concat(F.substring(number, F.lit(1), F.length(number) - 1), wanted.cast("string"))

    cyrillic = value.rlike(r"/\p{IsCyrillic}")
    by_script = lambda made: F.when(cyrillic, made("cyrillic")).otherwise(made("latin"))
    syllables = lambda script, n: [at(SYLLABLES[script], i % 63) for i in range(n)]
    given = lambda gender: F.initcap(by_script(lambda script: F.concat(*syllables(script, 2 + attempt), at(GIVEN_ENDINGS[script, gender], 63))))
    surname = F.initcap(by_script(lambda script: F.concat(*syllables(script, 3 + attempt))))
    name = F.when(kind == GIVEN_F, given("f")).when(kind == GIVEN_M, given("m")).otherwise(surname)
    phone = reformed(value, draw, r"^\+[0-9]+")
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card).when(kind == "phone", phone).otherwise(name)


def kind_of(value: Column) -> Column:
    kind = F.substring_index(value, "/", 1)
    for name, pattern in reversed([*KINDS.items()][:-1]):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def name_parts(hit: Column) -> tuple[Column, Column, Column]:
    """Form of address, given name and surname of a name, the last two as kind/part; nulls for other entities."""
    title = F.regexp_extract(hit, f"^({TITLES}) ", 1)
    words = F.split(F.substring(hit, F.length(title) + 2, F.length(hit)), " ")
    given = F.concat(F.when(title.isin(*FEMALE_TITLES), f"{GIVEN_F}/").otherwise(f"{GIVEN_M}/"), F.get(words, F.lit(0)))
    named = title != ""
    return F.when(named, title), F.when(named & (F.size(words) > 1), given), F.when(named, F.concat(F.lit(f"{SURNAME}/"), F.element_at(words, -1)))


def entities_of(hit: Column) -> Column:
    """The entities a place holds: the parts of a name, or the place itself."""
    title, given, surname = name_parts(hit)
    return F.when(title.isNull(), F.array(hit)).otherwise(F.array_compact(F.array(given, surname)))


def surrogate_of(hit: Column, known: Column) -> Column:
    """What replaces a place, given the surrogates of its text's entities."""
    title, given, surname = name_parts(hit)
    return F.when(title.isNull(), known[hit]).otherwise(F.concat_ws(" ", title, F.when(given.isNotNull(), known[given]), known[surname]))


def mention_of(word: Column, known: Column) -> Column:
    """What replaces a word that is part of a name of its text; null for other words."""
    return F.coalesce(*[known[F.concat(F.lit(f"{kind}/"), word)] for kind in (SURNAME, GIVEN_F, GIVEN_M)])


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) of distinct entities (value): one each, apart from each other and from all entities."""
    known = stored(entities.withColumn("kind", kind_of(F.col("value"))), "entities")
    settled, open_, attempt = None, known, 0
    while True:
        drawn = with_surrogate(open_, attempt, key)
        taken = known.select(F.regexp_replace("value", f"^(?:{GIVEN_F}|{GIVEN_M}|{SURNAME})/", "").alias("surrogate"))
        if settled is not None:
            taken = taken.unionByName(settled.select("surrogate"))
        first = F.row_number().over(Window.partitionBy("surrogate").orderBy("value")) == 1
        marked = drawn.withColumn("first", first).join(taken.withColumn("used", F.lit(True)).distinct(), "surrogate", "left")
        round_ = stored(marked.select("value", "kind", "surrogate", (F.col("first") & F.col("used").isNull()).alias("free")), "surrogates")
        free = round_.filter("free").select("value", "surrogate")
        settled = free if settled is None else settled.unionByName(free)
        open_, attempt = round_.filter("NOT free").select("value", "kind"), attempt + 1
        if open_.isEmpty():
            return settled


def may_hold_entity(text: Column) -> Column:
    """Whether ``text`` has an at sign, a digit or a form of address, as every entity does; quick to see."""
    found = text.rlike("[@0-9]")
    for title in FEMALE_TITLES + MALE_TITLES:
        found = found | text.contains(f"{title} ")
    return found


def pseudonymized(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, plus ``n_entities``, the number of places replaced."""
    columns = docs.columns
    touched = F.coalesce(may_hold_entity(F.col("text")) & F.col("text").rlike(ENTITY), F.lit(False))
    untouched = docs.filter(~touched).withColumn("n_entities", F.lit(0))
    found = docs.filter(touched).withColumn("_hits", F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
    # A text is joined by its digest, as rows may share a doc_id.
    hits = stored(found.select(F.sha2("text", 256).alias("_of"), F.explode(F.array_distinct(F.flatten(F.transform("_hits", entities_of)))).alias("value")).distinct(), "entity-places")
    chosen = surrogates(hits.select("value").distinct(), key)
    maps = hits.join(chosen, "value").groupBy("_of").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_map"))
    joined = found.withColumn("_of", F.sha2("text", 256)).join(maps, "_of")
    known = F.col("_map")
    named = F.exists(F.map_keys(known), lambda value: value.startswith(f"{SURNAME}/"))
    words = lambda gap: F.regexp_extract_all(gap, F.lit(MENTION), F.lit(0))
    swapped = lambda gap: F.array_join(F.zip_with(F.split(gap, MENTION, -1), words(gap), lambda rest, word: F.concat(rest, F.coalesce(mention_of(word, known), word, F.lit("")))), "")
    mentions = lambda gap: F.size(F.filter(words(gap), lambda word: mention_of(word, known).isNotNull()))
    gaps = joined.withColumn("_gaps", F.split("text", ENTITY, -1)).withColumn("_named", named)
    count = F.when(F.col("_named"), F.aggregate("_gaps", F.lit(0), lambda n, gap: n + mentions(gap))).otherwise(0)
    apart = F.when(F.col("_named"), F.transform("_gaps", swapped)).otherwise(F.col("_gaps"))
    parts = F.zip_with(apart, "_hits", lambda gap, hit: F.concat(gap, F.coalesce(surrogate_of(hit, known), F.lit(""))))
    replaced = gaps.withColumn("_new", F.array_join(parts, "")).withColumn("n_entities", F.size("_hits") + count)
    return untouched.unionByName(replaced.select(*[F.col("_new" if c == "text" else c).alias(c) for c in columns], "n_entities"))


def pseudonymized_documents(spark: SparkSession, root: str, key: str) -> DataFrame:
    """Every document with surrogates in place of personal data, drawn by the secret ``key``."""
    return pseudonymized(read(spark, root, "documents").select("doc_id", "text"), key)
