"""Replacement of personal data and secrets by surrogates, in Spark SQL expressions.

Detected entities keep their form: letters become letters of the same kind,
case and script, digits become digits, and separators stay. Within one kind of
entity the replacement is a keyed permutation of all strings of the same form,
so different entities get different surrogates and every mention of an entity
gets the same one, without a table of those seen. It shifts each character
by a keyed hash of the characters before it, then of those after it. In long
values, which hardly ever meet by chance, a hash of the whole value and the place
will do.

First names and network addresses do not fit a permutation of characters, and a
surrogate may by chance be a value that the texts really hold. All entities of
the corpus are therefore checked; those that collide are given another key, and
after some attempts a longer form, as the texts may hold all strings of a short one.

Names are found behind a title. Where a document also uses the words of such a
name without it, they get the same surrogates.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from melodex.session import stored

HONORIFICS = {
    "m": ("Mr", "MR", "Herr", "Monsieur", "Señor", "Sr", "господин"),
    "f": ("Mrs", "MRS", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа"),
    "any": ("Dr", "Prof", "Professor"),
}
FIRST_NAMES = {
    ("m", "latin"): ("Adam", "Bruno", "David", "Felix", "Hugo", "Jonas", "Leon", "Martin", "Oscar", "Simon", "Tomas", "Victor"),
    ("f", "latin"): ("Alice", "Clara", "Diana", "Emma", "Hanna", "Julia", "Laura", "Maria", "Nora", "Sofia", "Teresa", "Vera"),
    ("any", "latin"): ("Alex", "Charlie", "Jamie", "Kim", "Robin", "Sascha"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"),
    ("f", "cyrillic"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Юлия"),
    ("any", "cyrillic"): ("Валя", "Женя", "Саша"),
    ("m", "greek"): ("Γιάννης", "Γιώργος", "Κώστας", "Νίκος", "Πέτρος", "Σπύρος"),
    ("f", "greek"): ("Άννα", "Ελένη", "Ειρήνη", "Κατερίνα", "Μαρία", "Σοφία"),
    ("any", "greek"): ("Αλέξις",),
}
_TITLES = "|".join(t for titles in HONORIFICS.values() for t in sorted(titles, key=len, reverse=True))
_TITLED = rf"(?:(?:{_TITLES})\.? )++"
_SECRET_WORD = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)"
_EQUALS = r"[ \t]*+\s{0,2}[=:][ \t]*+\s{0,2}"
_QUOTED = "|".join(rf"{q}(?=[^{q}\r\n]*[\p{{L}}\p{{N}}])(?:[^{q}\\\r\n]|\\.)++{q}" for q in "\"'")
_QUOTED_SIGNS = "|".join(rf"{q}[^{q}\p{{L}}\p{{N}}\r\n]*+{q}" for q in "\"'")
# A secret is all up to the closing quote, or else up to white space, if it holds anything to change. Behind a quoted key
# word, as in JSON, only numbers have no quotes.
_NAMED_SECRET = (
    rf"{_SECRET_WORD}(?:[\"']{_EQUALS}(?:{_QUOTED}|\d[^\s,}}\]]*+)|{_EQUALS}(?:{_QUOTED}|(?!{_QUOTED_SIGNS})(?=\S*[\p{{L}}\p{{N}}])\S++))"
)
_KEY_BLOCK = "-----{} [A-Z ]{{0,20}}PRIVATE KEY-----"
# A word of a name may hold apostrophes, hyphens and inner capitals, but no possessive ending. Initials and particles come before one.
_NAME_WORD = r"\p{Lu}(?:(?!['’]s(?!\p{L}))['’-]?[\p{L}\p{M}])++"
_BEFORE_NAME = (
    r"(?:\p{Lu}\. ?|\p{Lu} (?=\p{Lu}['’]?\p{L})"
    r"|(?:van|von|vom|zu|zum|zur|de|del|della|der|den|di|da|das|do|dos|du|la|le|el|al|bin|ibn|ter|ten) (?=\p{Lu}|\p{Ll}{2,5} \p{Lu}))*+"
)

# What is detected, in order of precedence, each at the start of a word. Repetitions are possessive or bounded, so that
# long runs of one kind of character cost no more than others.
ENTITIES = {
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,8}",
    "secret": _NAMED_SECRET
    + r"|(?:AKIA|ASIA)[A-Z0-9]{16}(?![\p{L}\p{N}])"
    r"|(?:Bearer |sk-|gh[oprsu]_)(?=[\w.~+/-]*\d)[\w.~+/-]{16,}+=*+"
    rf"|{_KEY_BLOCK.format('BEGIN')}[A-Za-z0-9+/=\s]++{_KEY_BLOCK.format('END')}"
    r"|(?=[a-fA-F]{0,31}\d)[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])",
    "address": r"(?<!\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "network": r"(?<![:.])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
    r"|(?=[a-fA-F:]*\d)(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6})(?![\p{L}\p{N}:])",
    "phone": r"(?<!\+)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
    r"|(?<![+.-])0\d{2,4}[ -]\d{3,4}[ -]\d{3,4}(?!\d)"
    r"|(?<!\+)\+\d(?:[ .()-]{0,2}\d){7,14}(?!\d)",
    "number": r"(?<!\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?![\p{L}\d])",
    "account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\d])",
    "name": rf"{_TITLED}{_BEFORE_NAME}{_NAME_WORD}(?: (?!(?:{_TITLES})(?!\p{{L}})){_BEFORE_NAME}{_NAME_WORD})*+",
}
DETECT = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(ENTITIES.values())})"
# Every entity holds one of these; texts without any need no closer look.
SIGNS = rf"[0-9@=:]|AKIA|ASIA|PRIVATE KEY-|(?:{_TITLES})[. ]"
# The start and the end of a match that stay as they are, by kind: country code, key word, title, top-level domain.
KEPT_START = {
    "secret": rf"^(?:{_SECRET_WORD}[\"']?{_EQUALS}[^\p{{L}}\p{{N}}]*+|(?:AKIA|ASIA)(?=[A-Z0-9]{{16}}$)"
    rf"|Bearer |sk-|gh[oprsu]_|{_KEY_BLOCK.format('BEGIN')})",
    "phone": r"^\+\d{1,3}(?=[ .(-])",
    "account": r"^[A-Z]{2}",
    "name": rf"^{_TITLED}",
}
KEPT_END = {"email": r"\.[^.@]+$", "secret": rf"{_KEY_BLOCK.format('END')}$|(?<=[\p{{L}}\p{{N}}])[^\p{{L}}\p{{N}}]++$"}
# Letters change within their row, which keeps script, accents and the pattern of vowels and consonants.
LETTERS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåæèéêëìíîïòóôõöøùúûü", "çðñýþÿß",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
)
HEX = "0123456789abcdef"
# Where letters of no row go, by script; all others become Latin ones.
OTHER_LETTERS = {
    r"\p{N}": "0123456789",
    r"\p{IsHan}": "的一是不在人有我他这中大来上个国和说们为子时道出会三要于下得可你年生自能对后学家种事方成所经去法当起看定天分还进好小部其些主样理心本前开",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてとなにぬねのはひふへほまみむめもやゆよらりるれろわ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテトナニヌネノハヒフヘホマミムメモヤユヨラリルレロワ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하고노도로모보소오조초코토포호구누두루무부수우주추쿠투푸후기니디리미비시이지치키티피히",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsDevanagari}": "कखगघचछजझटठडढणतथदधनपफबभमयरलवशषसह",
    r"\p{IsThai}": "กขคงจฉชซญฎฏฐฑฒณดตถทธนบปผฝพฟภมยรลวศษสหฬอฮ",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшщыэюя",
}
LATIN = "abcdefghijklmnopqrstuvwxyz"
SAME_FORM_ATTEMPTS = 4
LONG_VALUE = 256


def _text(value: str) -> Column:
    return F.lit(value)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _letters(value: Column) -> Column:
    """The characters that a surrogate changes, in lower case."""
    return F.lower(F.regexp_replace(value, r"[^\p{L}\p{N}]", ""))


def _shift(key: Column, *parts: Column) -> Column:
    """A keyed pseudo-random number below 2^32."""
    digest = F.sha2(F.concat_ws("\n", key, *parts, key), 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _moved(char: Column, by: Column, rows: Column) -> Column:
    """``char`` moved along the row that holds it; a letter of no row goes to some place in the row of its script."""
    def along(row: Column) -> Column:
        at = F.instr(row, char)
        place = F.pmod(F.when(at > 0, at - 1).otherwise(F.ascii(char)) + by, F.length(row)).cast("int") + 1
        return F.substr(row, place, F.lit(1))

    other = reduce(lambda rest, script: F.when(char.rlike(script), OTHER_LETTERS[script]).otherwise(rest), OTHER_LETTERS, _text(LATIN))
    return _let(F.coalesce(F.get(F.filter(rows, lambda r: F.instr(r, char) > 0), F.lit(0)), other), along)


def _rows(letters: Column) -> Column:
    hexadecimal = letters.rlike("^[0-9a-f]{32,}$")
    return F.when(hexadecimal, F.array(_text(HEX))).otherwise(F.array(*map(_text, LETTERS)))


def _permuted(letters: Column, key: Column, rows: Column | None = None) -> Column:
    """A keyed permutation of the strings that have the same kinds of letters in the same places."""
    def both_ways(rows: Column) -> Column:
        ahead = F.transform(
            F.split(letters, ""), lambda c, i: _moved(c, _shift(key, F.lit("ahead"), F.substr(letters, F.lit(1), i)), rows)
        )
        return _let(F.concat_ws("", ahead), lambda a: F.concat_ws("", F.transform(
            F.split(a, ""), lambda c, i: _moved(c, _shift(key, F.lit("back"), F.substr(a, i + 2)), rows)
        )))

    return _let(_rows(letters) if rows is None else rows, both_ways)


def _laid_over(value: Column, letters: Column) -> Column:
    """``letters`` in the places, and in the case, of the letters and digits of ``value``."""
    def write(new: Column) -> Column:
        def place(char: Column, i: Column) -> Column:
            at = F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), r"[^\p{L}\p{N}]", ""))
            letter = F.substr(new, at, F.lit(1))
            return F.when(~char.rlike(r"[\p{L}\p{N}]"), char).when(char.rlike(r"\p{Lu}"), F.upper(letter)).otherwise(letter)

        return F.concat_ws("", F.transform(F.split(value, ""), place))

    return _let(letters, write)


def _moved_by_place(value: Column, key: Column) -> Column:
    """Each letter of ``value`` moved by a keyed hash of the whole and its place, in time linear in the length."""
    def write(about: Column) -> Column:
        def place(char: Column, i: Column) -> Column:
            letter = _moved(F.lower(char), _shift(key, about["digest"], i.cast("string")), about["rows"])
            return F.when(~char.rlike(r"[\p{L}\p{N}]"), char).when(char.rlike(r"\p{Lu}"), F.upper(letter)).otherwise(letter)

        return F.concat_ws("", F.transform(F.split(value, ""), place))

    return _let(F.struct(F.sha2(F.lower(value), 256).alias("digest"), _rows(_letters(value)).alias("rows")), write)


def _changed(value: Column, key: Column) -> Column:
    permuted = _laid_over(value, _let(_letters(value), lambda letters: _permuted(letters, key)))
    return F.when(F.length(value) > LONG_VALUE, _moved_by_place(value, key)).otherwise(permuted)


def _kind(match: Column) -> Column:
    return reduce(
        lambda rest, kind: F.when(match.rlike(f"^(?:{ENTITIES[kind]})$"), kind).otherwise(rest), reversed(ENTITIES), _text("name")
    )


def _by_kind(kind: Column, patterns: dict[str, str], match: Column) -> Column:
    found = _text("")
    for name, pattern in patterns.items():
        found = F.when(kind == name, F.regexp_extract(match, pattern, 0)).otherwise(found)
    return found


def _address(value: Column, key: Column) -> Column:
    """Four numbers below 256, each shifted by a keyed hash of those before it."""
    parts = F.split(value, r"\.")
    return F.concat_ws(".", F.transform(parts, lambda p, i: F.pmod(
        p.cast("int") + _shift(key, F.concat_ws(".", F.slice(parts, F.lit(1), i))), F.lit(256)
    ).cast("string")))


def _gender(title: Column) -> Column:
    """``m``, ``f``, or ``any`` for titles that don't tell; of several titles the first counts."""
    def one_of(gender: str) -> Column:
        return title.rlike(f"^(?:{'|'.join(HONORIFICS[gender])})(?!\\p{{L}})")

    return F.when(one_of("m"), "m").when(one_of("any"), "any").otherwise("f")


def _name(title: Column, value: Column, key: Column) -> Column:
    """A first name of the title's gender and the name's script before changed other names; particles stay."""
    words = F.split(value, " ")
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(value.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    pool = F.array(_text("X"))
    for (g, s), names in FIRST_NAMES.items():
        pool = F.when((_gender(title) == g) & (script == s), F.array(*map(_text, names))).otherwise(pool)

    def write(word: Column, i: Column) -> Column:
        first = (i == 0) & (F.size(words) > 1) & word.rlike(f"^{_NAME_WORD}$")
        given = F.get(pool, F.pmod(_shift(key, F.lower(word)), F.size(pool)).cast("int"))
        return F.when(first, given).when(word.rlike(r"^\p{Lu}"), _changed(word, key)).otherwise(word)

    return F.array_join(F.transform(words, write), " ")


def _entity(match: Column) -> Column:
    """Kind, kept start and end, and the value between them, of one match."""
    def split(kind: Column) -> Column:
        start, end = _by_kind(kind, KEPT_START, match), _by_kind(kind, KEPT_END, match)
        value = F.substr(match, F.length(start) + 1, F.length(match) - F.length(start) - F.length(end))
        return F.struct(kind.alias("kind"), start.alias("start"), value.alias("value"), end.alias("end"))

    return _let(_kind(match), split)


def _identity(entity: Column) -> Column:
    """What makes two mentions the same entity: case never counts, separators of numbers and signs around secrets neither."""
    plain = F.when(entity["kind"].isin("phone", "number", "account"), _letters(entity["value"])).otherwise(F.lower(entity["value"]))
    return F.concat_ws("|", entity["kind"], F.when(entity["kind"] == "name", _gender(entity["start"])).otherwise(""), plain, F.when(entity["kind"] == "email", F.lower(entity["end"])).otherwise(""))


def _surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The replacement of an entity's value; another ``attempt`` gives another one, later ones are longer."""
    more = F.repeat(F.when(entity["kind"] == "name", "a").otherwise("0"), (attempt / SAME_FORM_ATTEMPTS).cast("int"))
    value = F.when(entity["kind"] == "address", entity["value"]).otherwise(F.concat(entity["value"], more))
    return _let(
        F.concat_ws("\n", _text(key), entity["kind"], attempt.cast("string")),
        lambda keyed: F.when(entity["kind"] == "address", _address(value, keyed))
        .when(entity["kind"] == "name", _name(entity["start"], value, keyed))
        .when(entity["kind"] == "network", _laid_over(value, _permuted(_letters(value), keyed, F.array(_text(HEX)))))
        .otherwise(_changed(value, keyed)),
    )


def _found(text: Column) -> Column:
    matches = F.when(text.rlike(SIGNS), F.regexp_extract_all(text, _text(DETECT), F.lit(0)))
    return F.transform(F.coalesce(matches, F.array().cast("array<string>")), _entity)


def _name_words(found: Column) -> Column:
    """(gender, old, new) of the words of all names in ``found``, those of full names first."""
    def words(name: Column) -> Column:
        return F.zip_with(F.split(name["value"], " "), F.split(name["new"], " "), lambda old, new: F.struct(
            _gender(name["start"]).alias("gender"), old.alias("old"), new.alias("new")
        ))

    def by_length(names: Column) -> Column:
        return F.concat(F.filter(names, lambda n: n["value"].contains(" ")), F.filter(names, lambda n: ~n["value"].contains(" ")))

    names = _let(F.array_distinct(F.filter(found, lambda e: e["kind"] == "name")), by_length)
    return F.array_distinct(F.filter(F.flatten(F.transform(names, words)), lambda w: w["old"].rlike(f"^{_NAME_WORD}$")))


def _joined(gaps: Column, new: Column) -> Column:
    """The text of ``gaps`` with the strings of ``new`` between them."""
    return F.concat_ws("", F.flatten(F.zip_with(gaps, new, lambda gap, n: F.array(gap, F.coalesce(n, F.lit(""))))))


def colliding_entities(entities: DataFrame, key: str) -> DataFrame:
    """(identity, attempt) of the entities whose first surrogate is taken, with an attempt that is free.

    ``entities`` has one row (identity, entity) per distinct entity. A
    surrogate is taken if an entity of the smaller identity has it or if it is
    itself an entity of the texts. Every round moves only those that collide.
    """
    real = entities.select(F.col("identity").alias("made"), F.lit(True).alias("real"))
    current = entities.withColumn("attempt", F.lit(0))
    while True:
        e = F.col("entity")
        replaced = F.struct(e["kind"].alias("kind"), e["start"].alias("start"), _surrogate(e, key, F.col("attempt")).alias("value"), e["end"].alias("end"))
        made = stored(current.select("identity", "entity", "attempt", _let(replaced, _identity).alias("made")), "surrogates")
        rank = F.row_number().over(Window.partitionBy("made").orderBy("identity"))
        clash = made.withColumn("rank", rank).join(real, "made", "left").where((F.col("rank") > 1) | F.coalesce("real", F.lit(False)))
        taken = stored(clash.select("identity"), "taken_surrogates")
        if taken.isEmpty():
            return made.where("attempt > 0").select("identity", "attempt")
        again = taken.withColumn("again", F.lit(1))
        current = made.join(again, "identity", "left").select(
            "identity", "entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")
        )


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with every detected entity in ``text_col`` replaced by its surrogate.

    Everything between the entities, all other columns and the number of rows
    stay as they are; a NULL text stays NULL. The same ``key`` gives the same
    surrogates in every run over the same texts; without it they can't be
    traced back. Detected are e-mail and network addresses, phone, card and
    account numbers, passwords, tokens and keys, and names after a title, with all other
    mentions of their words in the same document.
    """
    text = F.col(text_col)
    entities = (
        docs.select(F.explode_outer(_found(text)).alias("entity"))
        .where("entity is not null")
        .select(_identity(F.col("entity")).alias("identity"), "entity")
        .groupBy("identity")
        .agg(F.min("entity").alias("entity"))
    )
    moved = stored(colliding_entities(stored(entities, "entities"), key), "moved_surrogates")
    attempts, source = F.create_map().cast("map<string,int>"), docs
    if not moved.isEmpty():
        # Only documents that mention a moved entity get a map of attempts.
        mentions = docs.select(F.col(id_col).alias("_mention"), F.explode_outer(_found(text)).alias("entity"))
        own = (
            mentions.where("entity is not null")
            .select("_mention", _identity(F.col("entity")).alias("identity"))
            .distinct()
            .join(moved, "identity")
            .groupBy("_mention")
            .agg(F.map_from_entries(F.collect_list(F.struct("identity", "attempt"))).alias("_attempts"))
        )
        source = docs.join(stored(own, "document_attempts"), F.col(id_col).eqNullSafe(F.col("_mention")), "left")
        attempts = F.coalesce("_attempts", attempts)

    def with_new(entity: Column) -> Column:
        attempt = F.coalesce(F.try_element_at(attempts, _identity(entity)), F.lit(0))
        return entity.withField("new", _surrogate(entity, key, attempt))

    def written(found: Column, names: Column) -> Column:
        def entity(e: Column) -> Column:
            # A surname behind a title follows the full name in the same document.
            known = F.filter(names, lambda n: (e["kind"] == "name") & (n["old"] == e["value"]) & (n["gender"] == _gender(e["start"])))
            return F.concat(e["start"], F.coalesce(F.get(known, F.lit(0))["new"], e["new"]), e["end"])

        def gap(piece: Column) -> Column:
            words = F.array_join(F.transform(names, lambda n: n["old"]), "|")
            mention = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?=\p{Lu})(?:"), words, F.lit(r")(?![\p{L}\p{N}])"))
            new = F.transform(
                F.regexp_extract_all(piece, mention, F.lit(0)), lambda m: F.get(F.filter(names, lambda n: n["old"] == m), F.lit(0))["new"]
            )
            return F.when(F.size(names) > 0, _joined(F.split(piece, mention, -1), new)).otherwise(piece)

        return _joined(F.transform(F.split(text, DETECT, -1), gap), F.transform(found, entity))

    def rewritten(entities: Column) -> Column:
        new = _let(F.transform(entities, with_new), lambda found: _let(_name_words(found), lambda names: written(found, names)))
        return F.when(F.size(entities) > 0, new).otherwise(text)

    replaced = _let(_found(text), rewritten)
    return source.select(*[replaced.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
