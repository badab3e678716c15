"""Replacement of personal data by surrogates that read like the original.

Emails, phone and card numbers, IP addresses of both versions, names after an English, French,
German or Spanish title, and credentials after a label such as ``api_key:`` are found in the texts. Every distinct entity gets one surrogate, drawn with a secret key, so a person stays the
same person throughout the corpus while nobody without the key can find out who it was.

A surrogate keeps type and format: digits stay digits, letters keep their case and script, and
punctuation, country codes and top-level domains stay. Names keep the gender that their titles or,
failing that, a common given name show. Mentions of one entity that are written differently, such as a phone number
with and without brackets, are one entity and are each replaced in their own format.

Surrogates are checked for collisions over the whole corpus: none equals another entity's
surrogate or an entity that really occurs. Those that do are drawn again, until none is left. When a format has too few surrogates, as initials
do, later ones are longer.

A title tells who is a person; the person is then replaced without one as well. A full name, that is
two words of a name after a title anywhere in the corpus, is looked for in every document. In a document that
names someone in either way, every further capitalised mention of those words is replaced too. A single word
is not looked for in other documents, where it is mostly another person's or none's. Initials are
replaced after titles only.

Defined results: a null text stays null and a text without personal data unchanged; where patterns
overlap, the first and then the longest match counts; every row is judged by its own text, also
when its id is null or repeated; all columns of the documents come back.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callcost.config import scratch_root
from callcost.llm.skew import join_hot
from callcost.sources.tables import read_input

# A label such as `api_key`, `"Password"` or `TOKEN`, what separates it from its value, and an opening quote.
LABEL = (r"(?i:passw(?:or[dt]|d)|passwd|pwd|passphrase|kennwort|contraseña|mot de passe|secret|token"
         r"|(?:api|auth|access|secret|private)[ _-]?key(?:[ _-]?id)?)(?:\\?[\"'`])?\s*(?:=>|:=|==?|:)\s*(?:\\?[\"'`])?")
# Quoted values are whole; others end at a space or separator, and are no plain words of under eight letters.
SECRET = (r"(?<=[\"'`])[^\"'`\n]{3,}[^\"'`\\\n](?=\\?[\"'`])"
          r"|(?=[^\s\"'`<>,;&]*\d)[^\s\"'`<>,;&]{3,}\w|[^\s\"'`<>,;&]{7,}\w")
TITLE = (r"(?<!\w)(?:(?P<female>(?i:mrs\.?|miss|madam|frau|fräulein|señor(?:it)?a|sra\.|srta\.|doña|dra\.|mme\.?|mlle\.?|madame|mademoiselle)|Ms\.?)"
         r"|(?P<male>(?i:mr\.?|mister|herrn?|señor|sr\.|monsieur)|(?<!\.)M\.)|(?i:dr\.?|prof\.?))[ \xa0]"
         r"(?:(?:(?:de|du|des|del|della|di|da|la|von|van|vom|zu|zum|der|den|ten)[ \xa0]|d['’])*(?![a-zß-öø-ÿа-яё-џα-ω])|(?<=\bM[rs]\.[ \xa0])|(?<=\bMrs\.[ \xa0]))")
LETTERS = r"[^\W\d_]+(?:-[^\W\d_]+|['’][^\W\d_]{2,})*"
# Words that may be names, and what stands between two of one name.
CAPITALISED = re.compile(r"\b(?=[^\W\d_])(?![a-zß-öø-ÿа-яё-џα-ω])[^\W\d_]+\b")
BETWEEN = (" ", "\xa0", ". ", ".\xa0", "-")
# Found are the named groups; what stands before them only shows what they are.
PATTERNS = {
    "email": r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)",
    "credential": rf"\b(?P<key>AKIA[0-9A-Z]{{16}})\b|{LABEL}(?P<credential>{SECRET})",
    # Addresses of version 6 that belong to someone begin with 2, 3 or f and have four digits in their first group.
    "ip": r"(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)|(?<![\w:.])(?i:[23f][\da-f]{3}(?:(?::[\da-f]{1,4}){7}"
          r"|(?::[\da-f]{1,4}){0,6}::(?:[\da-f]{1,4}(?::[\da-f]{1,4}){0,5})?))(?!:?\w))",
    # Grouped 3-3-4; international; French and German with the leading zero.
    "card": r"(?P<card>(?<!\w)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w))",
    "phone": r"(?P<phone>(?<![\w+])(?:\+?\d{0,3}[ .-]?\(?\d{3}\)?[ .-]\d{3}[ .-]?\d{4}|(?:\+|00)[1-9](?:[ \xa0./()-]{0,3}\d){7,14}"
             r"|0\d(?:(?:[ \xa0]\d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})|0\d{2,4}[ /-]\d{5,8})(?!\w))",
    "name": rf"{TITLE}(?P<name>{LETTERS}(?:(?:(?<=\b\w)\.)?[ \xa0](?=[^\W\d_])(?![a-zß-öø-ÿа-яё-џα-ω]){LETTERS}){{0,3}})",
}
# A text without any of these, in lower case, has no match of the pattern. Most texts are spared most patterns that way.
HINTS = {
    "email": ["@"],
    "credential": ["pass", "pwd", "kennwort", "contrase", "secret", "token", "key", "akia"],
    "name": ["mr", "ms.", "ms ", "ms\xa0", "m. ", "m.\xa0", "miss", "mister", "madam", "mme", "mlle", "mademoiselle", "monsieur", "frau", "fräulein",
             "herr", "señor", "sr.", "sra.", "srta.", "doña", "dr.", "dr ", "dr\xa0", "dra.", "prof"],
}
NUMBERS = re.compile(r"\d[\W_]{0,4}\d[\W_]{0,4}\d|[23fF][\da-fA-F]{3}:")
# Calling codes of one digit and of two; all others have three.
CALLING_CODE = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
# Digits of a phone number that are not dialled from abroad, and a prefix that stands for the plus sign.
NOT_DIALLED = r"^00|\(0\)"
# Common given names; the first surrogates are drawn from them.
FEMALE = "Alice Anna Clara Elena Emma Eva Julia Laura Lucia Maria Nina Olivia Paula Sara Sofia".split()
MALE = "Adam Andrew Carlos Daniel David Felix Hugo Jan John Karl Leo Lucas Martin Oscar Peter Thomas".split()
# Names beyond the lists are built for each script from syllables and an ending that shows the gender, if any.
SYLLABLES = [
    "ba be bo da de do fa fe ga ka ke ko la le li lo ma me mi mo na ne ni no pa pe ra re ri ro sa se si so ta te ti to va ve vi".split(),
    "ба бе бо ва ве ви га да де до за ка ко ла ле ли ло ма ме ми мо на не ни но па по ра ре ри ро са се си со та те ти то".split(),
    "βα βε γα γε δα δε δο ζα θα θε κα κε κο λα λε λι λο μα με μι μο να νε νι νο πα πε ρα ρε ρι ρο σα σε σι σο τα τε τι το".split(),
]
ENDINGS = {
    "f": [["lina", "ria", "nia", "bella"], ["лина", "рия", "ния", "сия"], ["λίνα", "ρία", "νία", "νη"]],
    "m": [["ldo", "rius", "nder", "nius"], ["мир", "слав", "рий", "ний"], ["νος", "ρης", "λης", "μος"]],
    "": [["ller", "nsen", "rman", "ckley"], ["ренко", "нюк", "рук", "дзе"], ["ράκη", "τζή", "νίδη", "λλη"]],
}
# So many surrogates are drawn in the format of the entity; each one after them is a character longer.
SAME_LENGTH = 4
# Alphabets by script: letters are replaced within their own.
ALPHABETS = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщэюя", "αβγδεζηθικλμνξοπρστυφχψω"]
FOUND = "array<struct<start: int, length: int, kind: string, entity: string, mention: string, gender: string>>"


def canonical(kind: str, mention: str) -> str:
    """What differently written mentions of one entity have in common."""
    if kind == "phone":
        digits = re.sub(rf"{NOT_DIALLED}|\D", "", mention)
        return f"+{digits}" if mention.startswith(("+", "00")) or len(digits) > 10 and digits[0] != "0" else digits
    if kind == "card":
        return re.sub(r"\D", "", mention)
    if kind == "ip" and ":" in mention:
        try:
            return ipaddress.IPv6Address(mention).exploded
        except ValueError:
            return mention.lower()
    return mention if kind == "credential" else mention.lower()


@cache
def _any_of(kinds: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(PATTERNS[kind] for kind in kinds))


def _possible(text: str) -> tuple[str, ...]:
    """The kinds of which a text may hold some."""
    folded, numbers = text.casefold(), NUMBERS.search(text)
    return tuple(kind for kind in PATTERNS if (any(h in folded for h in HINTS[kind]) if kind in HINTS else numbers))


def find_entities(text: str | None) -> list[dict]:
    """The personal data of one text. The words of a name are entities of their own."""
    found, kinds = [], _possible(text or "")
    for m in _any_of(kinds).finditer(text) if kinds else ():
        kind = "credential" if m.lastgroup == "key" else m.lastgroup
        whole, titled = m[m.lastgroup], next((g[0] for g in ("female", "male") if m.groupdict().get(g)), None)
        for p in re.finditer(r"[^\W\d_]+" if kind == "name" else r"(?s).+", whole):
            # A title shows the gender of the word after it; those that follow are family names or further ones.
            gender = None if re.search(r"\s", whole[:p.start()]) else titled
            found.append({"start": m.start(m.lastgroup) + p.start(), "length": len(p[0]), "kind": kind,
                          "entity": canonical(kind, p[0]), "mention": p[0], "gender": gender if kind == "name" else None})
    return found


def find_full_names(text: str | None, found: list[dict]) -> list[dict]:
    """Neighbouring capitalised words, each pair once: ``full name`` if a title shows that they are one, else ``pair``."""
    named, last, kinds = {f["start"] for f in found if f["kind"] == "name"}, None, {}
    for m in CAPITALISED.finditer(text or ""):
        if last and text[last.end():m.start()] in BETWEEN:
            pair = f"{last[0]} {m[0]}".lower()
            if last.start() in named and m.start() in named:
                kinds[pair] = "full name"
            kinds.setdefault(pair, "pair")
        last = m
    return [{"start": 0, "length": 0, "kind": kind, "entity": pair, "mention": "", "gender": None} for pair, kind in kinds.items()]


def _name(entity: str, gender: str, draws: Iterator[int], attempt: int) -> str:
    """A name of the gender; names grow with the attempts, so there are always more of them than are taken."""
    script = next((i for i, a in enumerate(ALPHABETS) if any(c in a for c in entity)), 0)
    if gender and script == 0 and attempt < 2:
        names = FEMALE if gender == "f" else MALE
        return names[next(draws) % len(names)].lower()
    syllables, endings = SYLLABLES[script], ENDINGS[gender][script]
    return "".join(syllables[next(draws) % len(syllables)] for _ in range(1 + attempt // 2)) + endings[next(draws) % len(endings)]


def surrogate(key: bytes, kind: str, entity: str, attempt: int) -> str:
    """The surrogate of an entity in its canonical form. The kind of a name can tell the gender: ``name f``, ``name m``."""
    kind, _, gender = kind.partition(" ")
    seed = hmac.new(key, f"{kind}\0{entity}\0{attempt}".encode(), hashlib.sha256).digest()
    draws = iter(hashlib.shake_256(seed).digest(4 * len(entity) + 2 * attempt + 16))
    if kind == "name" and len(entity) > 1:
        listed = "f" if entity.capitalize() in FEMALE else "m" if entity.capitalize() in MALE else ""
        return _name(entity, gender or listed, draws, attempt)
    further = max(0, attempt + 1 - SAME_LENGTH)
    if kind == "ip" and ":" in entity:
        # The first digits tell what the address is for; groups of zeros stay while others suffice, as they are left out in writing.
        kept = 4 if entity[0] == "f" else 1
        groups = [g if not g or g == "0000" and not further else f"{1 + (next(draws) * 256 + next(draws)) % 0xFFFF:04x}" for g in entity.split(":")]
        return entity[:kept] + ":".join(groups)[kept:]
    if kind == "ip":
        return ".".join(str(1 + next(draws) % 254) for _ in range(4))
    keep = 0
    if kind == "phone":
        keep = CALLING_CODE.match(entity).end() if entity[0] == "+" else int(entity[0] == "0")
    kept_end = len(entity) - entity.rfind(".") if kind == "email" else 0
    out = []
    for i, c in enumerate(entity):
        alphabet = next((a for a in ALPHABETS if c.lower() in a), ALPHABETS[0])
        draw = next(draws) * 256 + next(draws)
        if i < keep or i >= len(entity) - kept_end or not c.isalnum():
            out.append(c)
        elif c.isdigit():
            out.append(str(draw % 10))
        else:
            letter = alphabet[draw % len(alphabet)]
            out.append(letter.upper() if c.isupper() else letter)
    more = "".join(str(next(draws) % 10) if entity[-1:].isdigit() else ALPHABETS[0][next(draws) % 26] for _ in range(further))
    return more + "".join(out) if kind == "email" else "".join(out) + more


def in_format(kind: str, mention: str, replacement: str) -> str:
    """A surrogate written the way the mention is."""
    if kind in ("phone", "card"):
        digits = iter(replacement.lstrip("+"))
        undialled = f"{NOT_DIALLED}|" if kind == "phone" else ""
        return re.sub(rf"{undialled}\d", lambda m: m[0] if len(m[0]) > 1 else next(digits), mention) + "".join(digits)
    if kind == "ip" and len(replacement) == 39:
        short = ipaddress.IPv6Address(replacement).compressed
        written = short if "::" in mention else re.sub(r"\b0{1,3}(?=\w)", "", replacement) if len(mention) < 39 else replacement
        return written.upper() if mention.isupper() else written
    if kind == "name":
        return replacement.upper() if mention.isupper() and len(mention) > 1 else replacement.capitalize() if mention[:1].isupper() else replacement
    return replacement.upper() if kind == "email" and mention.isupper() else replacement


def _entities(text: Column) -> Column:
    @F.arrow_udf(FOUND)
    def entities(texts: pa.Array) -> pa.Array:
        fields = [("start", pa.int32()), ("length", pa.int32()), ("kind", pa.string()), ("entity", pa.string()), ("mention", pa.string()), ("gender", pa.string())]
        found = ((t.as_py(), find_entities(t.as_py())) for t in texts)
        return pa.array([[*f, *find_full_names(t, f)] for t, f in found], pa.list_(pa.struct(fields)))

    return entities(text)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``(kind, entity, surrogate)`` for distinct entities, without collisions."""
    def draw(attempt: int) -> Column:
        @F.arrow_udf("string")
        def drawn(kinds: pa.Array, values: pa.Array) -> pa.Array:
            return pa.array([surrogate(key, k.as_py(), v.as_py(), attempt) for k, v in zip(kinds, values)], pa.string())

        return drawn("kind", "entity")

    # Names of either gender or none must differ from each other.
    entities = entities.withColumn("_type", F.substring_index("kind", " ", 1))
    real = entities.select("_type", F.col("entity").alias("surrogate"))
    done, waiting, attempt = None, entities, 0
    while True:
        drawn = waiting.withColumn("surrogate", draw(attempt)).checkpoint(eager=True)
        taken = real if done is None else real.unionByName(done.select("_type", "surrogate"))
        free = drawn.join(taken, ["_type", "surrogate"], "left_anti")
        won = free.groupBy("_type", "surrogate").agg(F.min(F.struct("entity", "kind")).alias("of")).select(
            "_type", "of.kind", "of.entity", "surrogate")
        done = (won if done is None else done.unionByName(won)).checkpoint(eager=True)
        waiting, attempt = waiting.join(done, ["kind", "entity"], "left_anti").checkpoint(eager=True), attempt + 1
        if waiting.isEmpty():
            return done.drop("_type")


def rewrite(text: str | None, spans: list[dict] | None, names: list[dict] | None) -> tuple[str | None, int]:
    """A text with its changes made, and how many there are.

    ``spans`` are mentions with their places; ``names`` are words to replace wherever they stand.
    """
    if text is None or not (spans or names):
        return text, 0
    known = {n["entity"]: n["surrogate"] for n in names or () if len(n["entity"]) > 1}
    further = [{"start": m.start(), "length": len(m[0]), "kind": "name", "mention": m[0], "surrogate": known[m[0].lower()]}
               for m in CAPITALISED.finditer(text) if m[0].lower() in known] if known else []
    parts, at, count = [], 0, 0
    for s in sorted([*(spans or ()), *further], key=lambda s: (s["start"], -s["length"])):
        if s["start"] >= at:
            parts += [text[at:s["start"]], in_format(s["kind"], s["mention"], s["surrogate"])]
            at, count = s["start"] + s["length"], count + 1
    return "".join([*parts, text[at:]]), count


def _named_in(mentions: DataFrame) -> DataFrame:
    """``(_row, entity)``: the words of names that each text mentions, with a title or as a full name known from one."""
    full = mentions.where(F.col("kind") == "full name").select("entity").distinct()
    pairs = mentions.where(F.col("kind") == "pair").select("_row", "entity")
    untitled = join_hot(pairs, full, ["entity"], ["_row"]).select("_row", F.explode(F.split("entity", " ")).alias("entity"))
    return mentions.where(F.col("kind") == "name").select("_row", "entity").unionByName(untitled).distinct()


def replace_personal_data(docs: DataFrame, key: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with surrogates in place of personal data, and ``n_replaced``."""
    scratch_root(docs.sparkSession)
    # Rows that agree in id and text have the same changes, so both together tell rows apart, nulls included.
    row = F.sha2(F.concat_ws("\n", docs[doc_id].cast("string"), docs[text]), 256)
    rows = docs.select(row.alias("_row"), _entities(docs[text]).alias("found"))
    mentions = rows.select("_row", F.explode("found").alias("m")).select("_row", "m.*").distinct().checkpoint(eager=True)
    placed = mentions.where(F.col("length") > 0)
    # A word is one entity wherever it stands. It has the gender of its titles if they agree; a family name can have both.
    entities = placed.groupBy("kind", "entity").agg(F.min("gender").alias("least"), F.max("gender").alias("most"))
    shown = F.when(F.col("least") == F.col("most"), F.concat("kind", F.lit(" "), "least")).otherwise(F.col("kind"))
    chosen = assign_surrogates(entities.select(shown.alias("kind"), "entity"), key).withColumn("kind", F.substring_index("kind", " ", 1))
    spans = join_hot(placed, chosen, ["kind", "entity"], ["_row"]).select(
        "_row", F.struct("start", "length", "kind", "mention", "surrogate").alias("span"))
    names = join_hot(_named_in(mentions), chosen.where(F.col("kind") == "name").drop("kind"), ["entity"], ["_row"]).select(
        "_row", F.struct("entity", "surrogate").alias("name"))
    changes = spans.unionByName(names, allowMissingColumns=True).groupBy("_row").agg(
        F.collect_list("span").alias("_spans"), F.collect_list("name").alias("_names"))

    @F.arrow_udf("struct<text: string, count: long>")
    def replaced(texts: pa.Array, spans: pa.Array, names: pa.Array) -> pa.Array:
        new = [rewrite(t.as_py(), s.as_py(), n.as_py()) for t, s, n in zip(texts, spans, names)]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in new], pa.string()), pa.array([c for _, c in new], pa.int64())], ["text", "count"])

    # The columns of the documents travel in one struct, so that none can clash with those of the changes.
    joined = docs.select(row.alias("_row"), F.struct(*[docs[c] for c in docs.columns]).alias("_doc")).join(changes, "_row", "left")
    new = joined.select("_doc", replaced(F.col("_doc")[text], "_spans", "_names").alias("_new"))
    return new.select(*[F.col("_new.text").alias(c) if c == text else F.col("_doc")[c].alias(c) for c in docs.columns],
                      F.col("_new.count").alias("n_replaced"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: bytes) -> DataFrame:
    """Every document with surrogates in place of personal data, drawn with a key that only its owner knows."""
    return replace_personal_data(read_input(spark, tables_dir, "documents").select("doc_id", "text"), key)
