"""Personal data replaced by surrogates of the same kind.

Mail addresses, phone and card numbers, network addresses, identity numbers,
credentials and names after a form of address are found by patterns.  Each
distinct entity gets one surrogate, made from a keyed hash: letters become
letters of the same script, digits digits, a woman's name a woman's name, and a
card number keeps its check sum.  The same entity therefore reads the same
everywhere in the corpus, however it is punctuated.  Entities whose surrogates
clash with one another, or with an entity that really occurs, draw again until
all differ.

First names and surnames are entities of their own, so "Dr. Maria Lopez" and
"Ms. Lopez" share a surname afterwards, and two people share a name only if they
did before.  Once a text names somebody with a form of address, the words of that
name are replaced in the rest of the text too.

Everything is built-in functions and joins.  Only texts with entities, and the
table of distinct entities, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import materialize

_MALE = r"Mr\.?|Sir|Herrn?|Monsieur|Señor|Sr\.|Signor|г-н|господин"
_FEMALE = r"Mrs\.?|Ms\.?|Miss|Madam|Frau|Madame|Mme|Señora|Sra\.|Signora|г-жа|госпожа"
_TITLE = rf"(?:{_MALE}|{_FEMALE}|Dr\.?|Prof\.?)[  ]"
#: One word of a name: "O'Brien" and "Smith-Jones" are one, the end of "Lopez's" is none.
_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:['’-]\p{Lu}\p{L}+)*"
_CREDENTIAL = r"(?i:password|passwd|secret|token|api[_-]?key)[ ]?[=:][ ]?[\"']?"
#: A password has a digit or a sign inside, which the word after "secret:" in a sentence has not, or is long.
_PASSWORD = (r"(?:(?=[^\s\"'<>]*(?:\d|[!@#$%^&*?+=_~|][^\s\"'<>]))[^\s\"'<>]{3,}[^\s\"'<>.,;:)]"
             r"|[A-Za-z0-9+/_-]{12,})")
_PATTERNS = (
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    rf"(?<![\p{{L}}\p{{N}}]){_CREDENTIAL}{_PASSWORD}",
    r"(?<![A-Z0-9])AKIA[A-Z0-9]{16}(?![A-Z0-9])",
    r"(?<![\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?!\d)",
    r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    r"(?<![\p{L}\p{N}+])\+\d{1,3}(?:[  ./-]?(?:\(\d{1,4}\)[ ]?)?\d){6,12}(?!\d)",
    r"(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{N}-])",
    rf"(?<![\p{{L}}\p{{N}}]){_TITLE}{_WORD}(?:[ ]{_WORD})?",
)
_ANY = "|".join(_PATTERNS)
_MENTION = rf"(?<![\p{{L}}\p{{N}}]){_WORD}"
#: What stays in front of the entity itself: form of address, name of a setting, country code.
_HEAD = rf"^(?:{_TITLE}|{_CREDENTIAL}|AKIA|\+\d{{1,3}}[ .-])"

#: Letters by script, to draw from; the last entry is for every other letter.
_LETTERS = (
    (r"\p{IsCyrillic}", "абвгдежзиклмнопрстуф"), (r"\p{IsGreek}", "αβγδεζηθικλμνοπρστυφ"),
    (r"\p{IsHan}", "安百昌东方高国海和建江金林明南平清山文新"), (r"\p{IsArabic}", "ابتجحدرزسشصطعفقكلمنه"),
    (r"\p{IsHangul}", "가강고김나남노대동라마민박서성수신안오정"), (r"\p{L}", "abcdefghijklmnoprstuvwz"))
_FIRST_NAMES = {
    ("m", "Latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Karl", "Leo",
                     "Martin", "Noah", "Oscar", "Paul"],
    ("f", "Latin"): ["Alice", "Berta", "Clara", "Diana", "Emma", "Frida", "Greta", "Helena", "Ida", "Julia", "Karin",
                     "Laura", "Maria", "Nina", "Olga", "Paula"],
    ("n", "Latin"): ["Alex", "Andrea", "Charlie", "Dana", "Eden", "Jamie", "Kim", "Lee", "Marion", "Robin", "Sam", "Sascha"],
    ("m", "Cyrillic"): ["Андрей", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Игорь", "Максим", "Олег", "Павел"],
    ("f", "Cyrillic"): ["Анна", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Юлия"],
}


def _entities(value: Column) -> Column:
    """The entities of a match in their order, each with kind, head, core, and the key that all its spellings share.

    A name has one entity for each of its words; the gender is that of the form of address.
    """
    head = F.regexp_extract(value, _HEAD, 0)
    core = F.substring(value, F.length(head) + 1, F.length(value))
    digits = F.regexp_replace(core, r"\D", "")
    kind = (F.when(value.rlike(f"^{_CREDENTIAL}"), "secret").when(value.rlike("@"), "mail")
            .when(value.rlike("^AKIA"), "secret").when(value.rlike(r"^\d+\.\d+\.\d+\.\d{1,3}$"), "address")
            .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), "identity").when(value.rlike(r"^\d[\d -]{12,}$"), "card").otherwise("phone"))
    gender = F.when(head.rlike(f"^(?:{_MALE})[  ]"), "m").when(head.rlike(f"^(?:{_FEMALE})[  ]"), "f")
    key = F.when(kind == "mail", F.lower(core)).when(kind.isin("card", "phone", "identity"), digits).otherwise(core)

    def entity(kind: Column, head: Column, core: Column, key: Column) -> Column:
        return F.struct(kind.alias("kind"), head.alias("head"), core.alias("core"), key.alias("key"), gender.alias("gender"))

    words = F.split(core, " ")
    surname = entity(F.lit("surname"), F.when(F.size(words) == 1, head).otherwise(""), F.element_at(words, -1),
                     F.lower(F.element_at(words, -1)))
    first = entity(F.lit("first name"), head, words[0], F.lower(words[0]))
    return (F.when(~value.rlike(f"^{_TITLE}"), F.array(entity(kind, head, core, key)))
            .when(F.size(words) == 1, F.array(surname)).otherwise(F.array(first, surname)))


def _luhn(digits: Column) -> Column:
    """Check sum, modulo 10, of a string of digits."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10


def _surrogate(kind: Column, key: Column, attempt: int, secret: str) -> Column:
    """The surrogate of an entity, in the form of its key."""
    stream = F.sha2(F.concat_ws("|", F.lit(secret), kind, key, F.lit(str(attempt))).cast("binary"), 512)

    def number(i: Column | int) -> Column:
        return F.conv(F.substring(stream, F.pmod(F.lit(i) * 3, F.lit(126)) + 1, F.lit(3)), 16, 10).cast("int")

    def draw(letters: str, i: Column) -> Column:
        return F.substring(F.lit(letters), number(i) % len(letters) + 1, F.lit(1))

    def letters(text: Column, hexadecimal: bool = False) -> Column:
        """Each letter or digit replaced by one like it."""
        def one(i: Column) -> Column:
            old = F.substring(text, i, F.lit(1))
            new = F.when(old.rlike("[0-9]"), draw("0123456789", i))
            if hexadecimal:
                new = new.when(text.rlike("^[0-9a-f]+$"), draw("abcdef", i))
            for script, alphabet in _LETTERS:
                new = new.when(old.rlike(script), F.when(old.rlike(r"\p{Lu}"), F.upper(draw(alphabet, i))).otherwise(draw(alphabet, i)))
            return new.otherwise(old)

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), one), "")

    more = F.lit("" if not attempt else str(attempt))
    domains = F.array(*[F.lit(f"example.{end}") for end in ("com", "net", "org")])
    mail = F.concat(letters(F.substring_index(key, "@", 1)), more, F.lit("@"), F.element_at(domains, number(40) % 3 + 1))
    address = F.concat_ws(".", *[(number(i) % 254 + 1).cast("string") for i in range(4)])
    # The first digit of a card names its network; the last one keeps the check sum.
    body = F.concat(F.substring(key, 1, 1), F.substring(letters(key), F.lit(2), F.length(key) - 2))
    card = F.concat(body, F.pmod(_luhn(key) - _luhn(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))
    phone = F.concat((number(0) % 8 + 2).cast("string"), F.substring(letters(key), F.lit(2), F.length(key)))
    # First names come with their gender in front; those that clash become double names.
    gender, name = F.substring(key, 1, 1), F.substring(key, F.lit(3), F.length(key))
    script = F.when(name.rlike(r"\p{IsCyrillic}"), "Cyrillic").otherwise("Latin")
    first = F.lit(None).cast("string")
    for (sex, kind_of_letters), names in _FIRST_NAMES.items():
        chosen = F.concat_ws("-", *[F.element_at(F.array(*map(F.lit, names)), number(i) % len(names) + 1)
                                    for i in range(attempt + 1)])
        first = F.when((gender == sex) & (script == kind_of_letters), chosen).otherwise(first)
    grown = letters(F.lit("a" * attempt))
    first = F.coalesce(first, F.initcap(F.concat(letters(name), grown)))
    return (F.when(kind == "mail", mail).when(kind == "address", address).when(kind == "card", card)
            .when(kind == "phone", phone).when(kind == "identity", letters(key))
            .when(kind == "first name", first).when(kind == "surname", F.initcap(F.concat(letters(key), grown)))
            # Short ones have few surrogates of their form; one that clashes grows.
            .otherwise(F.concat(letters(key, hexadecimal=True), grown)))


def assign(entities: DataFrame, secret: str) -> DataFrame:
    """Surrogates of distinct ``(kind, key)`` rows: adds ``surrogate``, different for all of a kind.

    Where several entities draw the same surrogate, the first keeps it; one
    that draws a real entity's key never does.  First names may be real ones;
    their keys begin with the gender, ``m|``, ``f|`` or ``n|`` for either.
    """
    pending = materialize(entities, "entities")
    real = pending.select("kind", F.col("key").alias("drawn"))
    done, attempt = None, 0
    while not pending.isEmpty():
        if attempt > 60:
            raise RuntimeError("surrogates keep clashing; there are more entities of a kind than surrogates")
        taken = real if done is None else real.unionByName(done.select("kind", F.lower("surrogate").alias("drawn")))
        same = Window.partitionBy("kind", "drawn").orderBy("key")
        drawn = pending.withColumn("surrogate", _surrogate(F.col("kind"), F.col("key"), attempt, secret)).withColumn(
            "drawn", F.when(F.col("kind") == "secret", F.col("surrogate")).otherwise(F.lower("surrogate")))
        drawn = drawn.withColumn("n", F.row_number().over(same))
        clash = taken.distinct().withColumn("clash", F.lit(True))
        drawn = materialize(drawn.join(clash, ["kind", "drawn"], "left").select(
            "kind", "key", "surrogate", (F.col("clash").isNull() & (F.col("n") == 1)).alias("good")), "surrogates")
        good = drawn.where("good").drop("good")
        done = good if done is None else done.unionByName(good)
        pending, attempt = drawn.where("NOT good").select("kind", "key"), attempt + 1
    return done if done is not None else entities.withColumn("surrogate", F.lit(""))


def _written(entity: Column, surrogate: Column) -> Column:
    """A surrogate with the head, punctuation and capitals of the original."""
    core, kind = entity["core"], entity["kind"]

    def digit(i: Column) -> Column:
        old = F.substring(core, i, F.lit(1))
        place = F.length(F.regexp_replace(F.substring(core, F.lit(1), i), r"\D", ""))
        return F.when(old.rlike(r"\d"), F.substring(surrogate, place, F.lit(1))).otherwise(old)

    punctuated = F.array_join(F.transform(F.sequence(F.lit(1), F.length(core)), digit), "")
    capital = kind.isin("mail", "first name", "surname") & (core == F.upper(core)) & (core != F.lower(core))
    return F.concat(entity["head"], F.when(kind.isin("card", "phone", "identity"), punctuated)
                    .when(capital, F.upper(surrogate)).otherwise(surrogate))


def replace(docs: DataFrame, secret: str, id: str = "doc_id", text: str = "text", output: str = "n_replaced") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and the number of replacements in ``output``.

    ``secret`` keys the surrogates: the same secret gives the same ones again,
    as long as no clash had to be settled and first names keep their gender.
    Null and empty texts stay as they are.  Every row comes back once, repeated
    rows and null ids too; a column named like ``output`` is replaced.
    """
    columns = [c for c in docs.columns if c != output]
    docs = docs.select(columns)
    has = F.coalesce(F.col(text).rlike(_ANY), F.lit(False))
    clean = docs.where(~has).withColumn(output, F.lit(0))
    marked = docs.where(has).withColumns({"__found": F.regexp_extract_all(F.col(text), F.lit(_ANY), F.lit(0)),
                                          "__row": F.xxhash64(id, text)})
    found = materialize(marked.select("__row", F.explode(F.array_distinct("__found")).alias("value")).distinct()
                        .select("__row", "value", F.posexplode(_entities(F.col("value"))).alias("place", "entity")), "found-entities")
    # A first name that goes with both genders, or with neither, gets one that does so too.
    gender = F.when(F.min("entity.gender") == F.max("entity.gender"), F.min("entity.gender")).otherwise("n")
    distinct = found.groupBy("entity.kind", "entity.key").agg(gender.alias("gender")).select(
        "kind", F.when(F.col("kind") == "first name", F.concat_ws("|", "gender", "key")).otherwise(F.col("key")).alias("key"))
    known = assign(distinct, secret).withColumn(
        "key", F.when(F.col("kind") == "first name", F.expr("substring(key, 3)")).otherwise(F.col("key")))
    new = found.join(known, (found["entity.kind"] == known["kind"]) & (found["entity.key"] == known["key"])).select(
        "__row", "value", "place", "entity", "surrogate", _written(F.col("entity"), F.col("surrogate")).alias("new"))
    values = new.groupBy("__row", "value").agg(F.array_sort(F.collect_list(F.struct("place", "new"))).alias("parts")).select(
        "__row", F.struct("value", F.array_join("parts.new", " ").alias("new")).alias("value"), F.lit(None).alias("word"))
    # A word that is both first name and surname in a text reads as the first name where it stands alone.
    words = new.where("entity.kind IN ('first name', 'surname')").groupBy("__row", "entity.key").agg(
        F.min_by("surrogate", "entity.kind").alias("surrogate")).select(
        "__row", F.lit(None).alias("value"), F.struct("key", "surrogate").alias("word"))
    new = values.unionByName(words).groupBy("__row").agg(F.map_from_entries(F.collect_list("value")).alias("__new"),
                                                         F.map_from_entries(F.collect_list("word")).alias("__names"))

    def mentions(gap: Column) -> Column:
        """Words with a capital, as they stand and as they are to stand."""
        def named(word: Column) -> Column:
            name = F.element_at("__names", F.lower(word))
            return F.struct(word.alias("old"), F.when(word == F.upper(word), F.upper(name)).otherwise(name).alias("new"))

        return F.transform(F.regexp_extract_all(gap, F.lit(_MENTION), F.lit(0)), named)

    def renamed(gap: Column, words: Column) -> Column:
        return F.array_join(F.zip_with(F.split(gap, _MENTION, -1), words, lambda between, word: F.concat(
            between, F.coalesce(word["new"], word["old"], F.lit("")))), "")

    # Most texts name nobody, and the gaps between their entities stay as they are.
    split = marked.join(new, "__row").withColumn("__gaps", F.split(F.col(text), _ANY, -1)).withColumn(
        "__mentions", F.when(F.size("__names") > 0, F.transform("__gaps", mentions)))
    gaps = F.when(F.col("__mentions").isNull(), F.col("__gaps")).otherwise(F.zip_with("__gaps", "__mentions", renamed))
    pieces = F.zip_with(gaps, F.transform("__found", lambda v: F.element_at("__new", v)),
                        lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    mentioned = F.coalesce(F.size(F.filter(F.flatten("__mentions"), lambda word: word["new"].isNotNull())), F.lit(0))
    replaced = split.withColumns({text: F.array_join(pieces, ""), output: F.size("__found")
                                  + F.when(F.col("__mentions").isNull(), 0).otherwise(mentioned)})
    return clean.unionByName(replaced.select(*columns, output))
