"""Replacing personal data and credentials with surrogates of the same type and format.

Every value found gets one surrogate for the whole corpus, derived from a secret key: the same person, address or
number stays recognisable as the same, and different ones stay different. Phone and card numbers keep their
punctuation, cards their issuer and a valid check digit, names their gender and script. A name is known by a title;
its words are then replaced wherever the same text has them, with a title or without. Surrogates are checked
against each other and against all real values; one that clashes is drawn anew until none does.

Everything is DataFrame expressions. Only texts with a match are taken apart, and a value mentioned everywhere is
combined before its surrogate is joined.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareindex.llm.tables import stored

FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Señorita", "госпожа", "Госпожа")
MALE = ("Mr", "Herr", "Monsieur", "Señor", "господин", "Господин")
EITHER = ("Dr", "Prof", "Doctor", "Professor", "Mx")
_TITLE = rf"(?:(?:{'|'.join(FEMALE + MALE + EITHER)})(?:\.\s{{0,2}}|\s{{1,2}}))++"
_WORD = r"(?:\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]++)++|\p{Lu}[\p{L}\p{M}]++)"
# Initials and particles, which stand before a word of a name.
_SMALL = (
    r"(?:(?:(?:\p{Lu}\.)++|\p{Lu}|van|von|vom|zu|zur|der|den|de|del|della|di|da|das|do|dos|du|la|le|ter|ten|bin|bint|ibn"
    r"|al|el|af|av|y) |(?:al|el|d|l)[-'’])*+"
)
_NAME = rf"{_SMALL}{_WORD}(?: {_SMALL}{_WORD}){{0,3}}"
_INITIALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

# A value that is blacked out (one symbol repeated, perhaps in brackets or before a full stop) is no credential.
_MASKED = r"[(\[{<]*(?<mask>[^\p{L}\p{N}\s])\k<mask>{2,}+[.:!?)\]}>]*(?![^\s\"',;])"

# One alternative for each type; possessive runs keep long words linear.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|\b(?:ghp_|sk-)(?=[_-]*+[A-Za-z0-9])[A-Za-z0-9_-]{16,}+"
    r"|(?i:\b(?:password|passwd|secret|token|api_?key)\s{0,2}[=:]\s{0,2}[\"']?)"
    rf"(?!{_MASKED})[^\s\"',;]{{6,}}+",
    "ip": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\d]|\.\d)",
    "card": r"(?<![\d-])(?:(?:2[2-7]|[3-6]\d)\d\d(?:[ -]?\d{4}){2}[ -]?\d{1,4}|3\d{3}[ -]\d{6}[ -]\d{4,5})(?![\d-])",
    "phone": r"(?<![\d(+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)"
    r"|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "person": rf"(?<![\p{{L}}\p{{N}}]){_TITLE}{_NAME}",
}
ANY = "|".join(PATTERNS.values())

# Syllables of invented names; the endings carry the gender, and surnames have one for both.
_SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "ra", "se", "ti", "vo", "za", "lu", "ne", "do"),
    "cyrillic": ("ба", "де", "фи", "го", "ка", "ле", "ми", "но", "ра", "се", "ти", "во", "за", "лу", "не", "до"),
}
_ENDINGS = {"latin": {"female": "na", "male": "n", "given": "s", "surname": "rsen"},
            "cyrillic": {"female": "на", "male": "н", "given": "ль", "surname": "ренко"}}

# Letters that stand in for others of their script; those of a script that is not listed become Latin.
_LETTERS = {
    "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
    "Greek": "αβγδεζηθικλμνξοπρστυφχψω",
    "Arabic": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    "Hebrew": "אבגדהוזחטיכלמנסעפצקרשת",
    "Devanagari": "कखगघचछजझटठडढतथदधनपफबभमयरलवशसह",
    "Thai": "กขคงจชซดตถทนบปผพมยรลวสหอ",
    "Hangul": "가나다라마바사아자차카타파하고노도로모보소오조초코토포호",
    "Hiragana": "あいうえおかきくけこさしすせそたちつてとなにぬねの",
    "Katakana": "アイウエオカキクケコサシスセソタチツテトナニヌネノ",
    "Han": "天地人日月山水火木金土石田花草竹米衣食車門雨雪風雲",
}
LONGER = 8  # redraws after which a surrogate may be a character longer than its value, as short ones can run out


def _byte(seed: Column, place: Column) -> Column:
    """Pseudo-random number from 0 to 255 at a place of the seed's stream."""
    block = F.sha2(F.concat_ws("|", seed, F.floor(place / 32)), 256)
    return F.conv(F.substring(block, 2 * F.pmod(place, F.lit(32)) + 1, F.lit(2)), 16, 10).cast("int")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _like(text: Column, seed: Column) -> Column:
    """Other letters of the same script and other digits in the place of those of the text; everything else stays."""

    def other(c: Column, i: Column) -> Column:
        byte = _byte(seed, i)
        drawn = (
            F.when(c.rlike("[0-9]"), F.pmod(byte, F.lit(10)).cast("string"))
            .when(c.rlike("[a-z]"), F.char(97 + F.pmod(byte, F.lit(26))))
            .when(c.rlike("[A-Z]"), F.char(65 + F.pmod(byte, F.lit(26))))
            .when(c.rlike(r"[^\p{L}\p{N}]"), c)
            .when(c.rlike(r"\p{N}"), F.pmod(byte, F.lit(10)).cast("string"))
        )
        for script, letters in _LETTERS.items():
            letter = F.substring(F.lit(letters), F.pmod(byte, F.lit(len(letters))) + 1, F.lit(1))
            drawn = drawn.when(c.rlike(rf"\p{{Is{script}}}"), F.when(c.rlike(r"\p{Lu}"), F.upper(letter)).otherwise(letter))
        return drawn.otherwise(F.char(97 + F.pmod(byte, F.lit(26))))

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _unlike(text: Column, seed: Column, attempt: Column) -> Column:
    """As ``_like``, but never out of choices: a text of symbols alone becomes letters, and late attempts get longer."""
    model = F.when(text.rlike(r"[\p{L}\p{N}]"), text).otherwise(F.repeat(F.lit("a"), F.length(text)))
    return _like(F.concat(model, F.repeat(F.lit("0"), F.floor(attempt / LONGER).cast("int"))), seed)


def _with_check_digit(digits: Column) -> Column:
    """Card number whose last digit makes it valid (Luhn's rule)."""
    body = F.reverse(F.substring(digits, F.lit(1), F.length(digits) - 1))

    def add(total: Column, x: Column) -> Column:
        doubled = x["d"] * 2
        return total + F.when(x["odd"], x["d"]).when(doubled > 9, doubled - 9).otherwise(doubled)

    places = F.transform(F.split(body, ""), lambda c, i: F.struct(c.cast("int").alias("d"), (i % 2 == 1).alias("odd")))
    total = F.aggregate(places, F.lit(0), add)
    return F.concat(F.reverse(body), F.pmod(-total, F.lit(10)).cast("string"))


def _stem(seed: Column, length: Column, syllables: tuple[str, ...]) -> Column:
    """Beginning of an invented name, of that many syllables."""
    listed = F.array(*map(F.lit, syllables))
    chosen = F.transform(
        F.sequence(F.lit(1), length), lambda i: F.get(listed, F.pmod(_byte(seed, i), F.lit(len(syllables))))
    )
    return F.array_join(chosen, "")


def _surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """Surrogate of a canonical value, another one for each attempt."""
    seed = F.concat_ws("|", F.lit(key), kind, value, attempt)
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    reserved = F.when(domain.rlike(r"(^|\.)example\.(com|net|org)$"), domain).otherwise(
        F.concat(_like(F.substring_index(domain, ".", 1), F.concat(F.lit(key), domain)), F.lit(".example.com"))
    )
    octets = [F.lit(240) + F.pmod(_byte(seed, F.lit(0)), F.lit(15)), *(_byte(seed, F.lit(i)) for i in (1, 2, 3))]
    area = F.concat((F.pmod(_byte(seed, F.lit(40)), F.lit(8)) + 2).cast("string"), _like(F.lit("00"), seed))
    exchange = F.when(attempt < 16, F.lit("555")).otherwise(_like(F.lit("000"), F.concat(seed, F.lit("x"))))
    phone = F.when(F.length(value) == 10, F.concat(area, exchange, _like(F.lit("0000"), F.concat(seed, F.lit("n"))))
                   ).otherwise(_unlike(value, seed, attempt))
    card = _with_check_digit(F.concat(F.substring(value, 1, 2), _like(F.substring(value, 3, 30), seed)))
    result = (
        F.when(kind == "email", F.concat(_unlike(local, seed, attempt), F.lit("@"), reserved))
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "card", card)
        .when(kind == "phone", phone)
    )
    for script, syllables in _SYLLABLES.items():
        stem = _stem(seed, F.lit(3) + F.floor(attempt / 4).cast("int"), syllables)
        for role, ending in _ENDINGS[script].items():
            result = result.when(kind == f"{role} {script}", F.initcap(F.concat(stem, F.lit(ending))))
    return result.otherwise(F.concat(
        F.regexp_extract(value, r"^(AKIA|ghp_|sk-)?", 0),
        _unlike(F.regexp_replace(value, r"^(AKIA|ghp_|sk-)", ""), seed, attempt),
    ))


def _other_initials(text: Column, key: str) -> Column:
    """Each initial becomes another one, the same throughout the corpus."""
    for letters in _INITIALS:
        order = sorted(letters, key=lambda c: hashlib.sha256(f"{key}|{c}".encode()).digest())
        text = F.translate(text, "".join(order), "".join(order[1:] + order[:1]))
    return text


def _name_parts(found: Column, kinds: Column, key: str) -> Column:
    """Words of a name as ``_parts`` has them; ``kinds`` are those of its words if it has no title."""
    title = F.when(kinds == "", F.regexp_extract(found, f"^{_TITLE}", 0)).otherwise("")
    gender = F.when(title.rlike(rf"(?:^|\s|\.)(?:{'|'.join(FEMALE)})[.\s]"), "female").when(
        title.rlike(rf"(?:^|\s|\.)(?:{'|'.join(MALE)})[.\s]"), "male").otherwise("given")
    name = F.substring(found, F.length(title) + 1, F.length(found))
    words, gaps = F.regexp_extract_all(name, F.lit(_WORD), F.lit(0)), F.split(name, _WORD)

    def part(word: Column, i: Column) -> Column:
        script = F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
        role = F.when(i == F.size(words) - 1, "surname").otherwise(gender)
        return F.struct(
            F.concat(F.when(i == 0, title).otherwise(""), _other_initials(F.get(gaps, i), key)).alias("lead"),
            F.when(kinds == "", F.concat_ws(" ", role, script)).otherwise(F.get(F.split(kinds, ","), i)).alias("kind"),
            word.alias("raw"),
            F.when(word == F.upper(word), F.initcap(word)).otherwise(word).alias("value"),
        )

    return F.transform(words, part)


def _kinds(found: Column, people: Column) -> Column:
    """Types of the words of a match that repeats a name of ``people`` without a title, else an empty text."""
    words = F.regexp_extract_all(found, F.lit(_WORD), F.lit(0))
    kind = lambda word: F.get(F.filter(people, lambda p: F.upper(p["raw"]) == F.upper(word)), F.lit(0))["kind"]
    repeated = (F.size(people) > 0) & ~found.rlike(f"^{_TITLE}") & found.rlike(f"^{_NAME}$")
    listed = F.array_join(F.transform(words, lambda word: F.coalesce(kind(word), F.lit("surname latin"))), ",")
    return F.when(repeated & kind(F.get(words, F.lit(0))).isNotNull(), listed).otherwise("")


def _with_names(people: Column) -> Column:
    """``ANY`` and the names of ``people``, in runs of up to four words."""
    end = r"(?![\p{L}\p{N}])"
    words = F.array_distinct(F.flatten(F.transform(people, lambda p: F.array(p["raw"], F.upper(p["raw"])))))
    word = F.concat(F.lit("(?:"), F.array_join(F.reverse(F.array_sort(words)), "|"), F.lit(f"){end}"))
    return F.concat(F.lit(rf"{ANY}|(?<![\p{{L}}\p{{N}}])"), word, F.lit(f"(?: {_SMALL}"), word, F.lit("){0,3}"))


def _parts(found: Column, kinds: Column, key: str) -> Column:
    """Pieces of a match: text that stays before it (``lead``), its type, the text itself and its canonical form."""

    def part(lead: Column, kind: Column | str, raw: Column, value: Column) -> Column:
        kind = F.lit(kind) if isinstance(kind, str) else kind
        return F.struct(lead.alias("lead"), kind.alias("kind"), raw.alias("raw"), value.alias("value"))

    none = F.lit("")
    whole = lambda kind: f"^(?:{PATTERNS[kind]})$"
    label = F.regexp_extract(found, r"^(?i:password|passwd|secret|token|api_?key)\s{0,2}[=:]\s{0,2}[\"']?", 0)
    value = F.substring(found, F.length(label) + 1, F.length(found))
    return (
        F.when(kinds != "", _name_parts(found, kinds, key))
        .when(found.rlike(whole("email")), F.array(part(none, "email", found, F.lower(found))))
        .when(found.rlike(whole("ip")), F.array(part(none, "ip", found, found)))
        .when(found.rlike(whole("card")), F.array(part(none, "card", found, _digits(found))))
        .when(found.rlike(whole("phone")), F.array(part(none, "phone", found, F.right(_digits(found), F.lit(10)))))
        .when(found.rlike(whole("person")), _name_parts(found, kinds, key))
        .otherwise(F.array(part(label, "secret", value, value)))
    )


def _formatted(kind: Column, raw: Column, surrogate: Column) -> Column:
    """A number's surrogate with the punctuation of the text it replaces; digits before it (a country code) stay."""
    digits = _digits(raw)
    stream = F.concat(F.substring(digits, F.lit(1), F.length(digits) - F.length(surrogate)), surrogate)
    before = lambda i: F.length(_digits(F.substring(raw, F.lit(1), i + 1)))
    filled = F.transform(
        F.split(raw, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(stream, before(i), F.lit(1))).otherwise(c)
    )
    longer = F.substring(stream, F.length(digits) + 1, F.length(stream))
    return F.when(kind.isin("card", "phone"), F.concat(F.array_join(filled, ""), longer)).when(
        kind.rlike(" (?:latin|cyrillic)$") & (raw == F.upper(raw)), F.upper(surrogate)).otherwise(surrogate)


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``kind`` and ``value`` that no other value of the kind has or is."""
    named = values.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    while True:
        named = stored(named.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key)))
        real = named.select(F.col("kind").alias("real_kind"), F.col("value").alias("real"))
        rank = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "value"))
        judged = named.withColumn("rank", rank).join(
            real, (F.col("kind") == F.col("real_kind")) & (F.col("surrogate") == F.col("real")), "left"
        )
        clash = (F.col("rank") > 1) | F.col("real").isNotNull()
        judged = stored(judged.select("kind", "value", (F.col("attempt") + clash.cast("int")).alias("attempt"),
                                      clash.alias("clash")))
        if judged.filter("clash").isEmpty():
            return named.select("kind", "value", "surrogate")
        named = judged.drop("clash")


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Every document with surrogates in the place of personal data and credentials.

    Covers e-mail addresses, phone and card numbers, IP addresses, credentials and names after a title. Returns a row
    for each input row: ``doc_id``, ``text`` and ``n_replaced``. The same key gives the same surrogates for the same
    corpus. A null text stays null; texts without a match stay as they are. Repeated rows are treated alike; other
    columns are ignored. An empty table gives an empty result.
    """
    rows = documents.select("doc_id", "text")
    hit = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    clean = rows.filter(~hit).withColumn("n_replaced", F.lit(0).cast("long"))
    titled = F.filter("found", lambda m: m.rlike(f"^{_TITLE}{_NAME}$"))
    people = F.flatten(F.transform(titled, lambda m: _name_parts(m, F.lit(""), key)))
    named = F.size("people") > 0
    # Equal texts share a key; should different ones, they share the surrogates of both, which does no harm.
    dirty = (
        rows.filter(hit)
        .withColumns({"text_key": F.xxhash64("text"), "found": F.regexp_extract_all("text", F.lit(ANY), F.lit(0))})
        .withColumn("people", people)
        .withColumn("pattern", F.when(named, _with_names(F.col("people"))).otherwise(ANY))
        .withColumn("found", F.when(named, F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).otherwise(F.col("found")))
    )
    mention = F.transform("found", lambda m: F.struct(m.alias("match"), _kinds(m, F.col("people")).alias("kinds")))
    mentions = dirty.select(F.col("text_key").alias("of"), F.explode(mention).alias("mention"))
    mentions = stored(mentions.select("of", "mention.*").distinct())

    parts = mentions.select("match", "kinds").distinct().select(
        "match", "kinds", F.posexplode(_parts(F.col("match"), F.col("kinds"), key)).alias("place", "part")
    )
    # A number without a valid check digit is no card and stays as it is.
    card = (F.col("kind") != "card") | F.call_function("luhn_check", F.col("value"))
    parts = stored(parts.select("match", "kinds", "place", "part.*").filter(card))
    if not parts.filter(F.col("kind").startswith("given")).isEmpty():  # another title may tell the gender
        known = parts.filter(F.col("kind").rlike("^(?:fe)?male ")).groupBy(F.col("value").alias("of_value"))
        known = known.agg(F.min("kind").alias("known"))
        same = (F.col("value") == F.col("of_value")) & F.col("kind").startswith("given")
        parts = parts.join(known, same, "left").withColumn("kind", F.coalesce("known", "kind")).drop("known", "of_value")
    renamed = (
        parts.join(assign_surrogates(parts, key), ["kind", "value"])
        .withColumn("new", F.concat("lead", _formatted(F.col("kind"), F.col("raw"), F.col("surrogate"))))
        .groupBy("match", "kinds").agg(F.array_sort(F.collect_list(F.struct("place", "new"))).alias("new"))
        .select("match", "kinds", F.array_join(F.col("new.new"), "").alias("new"))
    )
    by_text = mentions.join(renamed, ["match", "kinds"]).groupBy("of").agg(
        F.map_from_entries(F.collect_list(F.struct("match", "new"))).alias("names")
    )
    between = F.when(named, F.split("text", F.col("pattern"), -1)).otherwise(F.split("text", ANY, -1))
    replaced = F.transform("found", lambda m: F.coalesce(F.try_element_at("names", m), m))
    woven = F.zip_with(between, replaced, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    n_replaced = F.size(F.filter("found", lambda m: F.map_contains_key("names", m)))
    changed = dirty.join(by_text, F.col("text_key") == F.col("of"), "left").select(
        "doc_id", F.when(F.col("names").isNull(), F.col("text")).otherwise(F.array_join(woven, "")).alias("text"),
        F.when(F.col("names").isNull(), 0).otherwise(n_replaced).cast("long").alias("n_replaced"),
    )
    return clean.unionByName(changed)
