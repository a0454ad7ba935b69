"""Replacing personal data with surrogates of the same type.

E-mail addresses, phone numbers, card numbers, IP addresses and names are found in whole texts. A
name is learned where it follows a title, and then found wherever the text mentions any word of it.
Each distinct value gets one surrogate for the whole corpus, drawn with a secret key and alike in
script, format and gender. Names get one for each word, so that the full and short forms of a name
still belong together. Draws that clash with another surrogate or with a real value are repeated
until all are distinct.
"""

from __future__ import annotations

import hashlib
import hmac
import random
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import materialize

# Titles by gender, with the given names that stand in for a name after them, by script.
TITLES = {"f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "госпожа"],
          "m": ["Mr", "Herr", "Monsieur", "Señor", "господин"]}
GIVEN_NAMES = {("f", "latin"): ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"],
               ("m", "latin"): ["Adam", "Daniel", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul"],
               ("f", "cyrillic"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Ольга"],
               ("m", "cyrillic"): ["Антон", "Борис", "Иван", "Максим", "Олег", "Павел"],
               ("f", "greek"): ["Άννα", "Ελένη", "Μαρία", "Σοφία"], ("m", "greek"): ["Γιώργος", "Νίκος", "Πέτρος", "Στέφανος"],
               ("f", "hebrew"): ["דנה", "מאיה", "נועה", "שרה"], ("m", "hebrew"): ["אורי", "דוד", "יונתן", "משה"],
               ("f", "arabic"): ["سارة", "فاطمة", "ليلى", "مريم"], ("m", "arabic"): ["أحمد", "خالد", "سامي", "يوسف"],
               ("f", "devanagari"): ["अनिता", "मीरा", "राधा", "सीता"], ("m", "devanagari"): ["अमित", "मोहन", "राहुल", "विजय"],
               ("f", "han"): ["芳", "娜", "敏", "静"], ("m", "han"): ["伟", "强", "军", "磊"],
               ("f", "kana"): ["さくら", "ゆい", "はな", "あおい"], ("m", "kana"): ["たろう", "けんじ", "ひろし", "まこと"],
               ("f", "hangul"): ["지은", "수진", "민지", "서연"], ("m", "hangul"): ["민준", "지훈", "성호", "현우"]}
SYLLABLES = {"latin": "ba be bo da de do ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo".split(),
             "cyrillic": "ба бе бо да де до ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то".split(),
             "greek": "βα βε βο δα δε δο κα κε κο λα λε λο μα με μο να νε νο ρα ρε ρο σα σε σο τα τε το".split(),
             "hebrew": list("אבגדהוזחטילמנסעפקרשת"), "arabic": list("بتجحدرزسشصطعفقكلمنهي"),
             "devanagari": "का की को गा गी गो ना नी नो मा मी मो रा री रो ला ली लो सा सी सो".split(),
             "han": list("安白成德方光海和华江金林明平青山文新永云"), "kana": list("あいうえおかきくけこさしすせたなまみやり"),
             "hangul": list("가나다라마바사아자하고노도로모보소오조호")}
# Letters that tell a script; names in any other get Latin surrogates.
SCRIPTS = {"cyrillic": "Ѐ-ӿ", "greek": "Ͱ-Ͽἀ-῿", "hebrew": "֐-׿", "arabic": "؀-ۿ", "devanagari": "ऀ-ॿ",
           "han": "㐀-鿿", "kana": "぀-ヿ", "hangul": "가-힣"}
# Vowel signs and accents, which belong to the letter before them.
_MARKS = r"\u0300-\u036f\u0591-\u05c7\u064b-\u065f\u0670\u0900-\u0903\u093a-\u094f"
# Scripts that put no spaces between words, or add endings without one.
_UNSPACED = re.compile(f"[{SCRIPTS['han']}{SCRIPTS['kana']}{SCRIPTS['hangul']}]")

_TITLE = "|".join(TITLES["f"] + TITLES["m"])
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.])",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,}(?![\w])",
    # The common grouping comes first, so that it doesn't take in digits that follow the number.
    "phone": r"(?<!\w)(?:(?:\+\d{1,3}[ .-]?)?\(?\d{3}(?:\)[ .-]?|[ .-])\d{3}[ .-]\d{4}(?!\w)|\+\d(?:[ ./()-]{0,2}\d){7,14}(?!\d))",
}
# Country codes where no separator ends them.
_COUNTRY = re.compile(r"\+(?:\d{1,3}(?!\d)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
_COMPILED = [(kind, re.compile(pattern, re.ASCII)) for kind, pattern in PATTERNS.items()]

# Small words inside names, which stay; words that may stand between a title and a name, or end one.
_SMALL = r"(?:(?:van|von|vom|zu|zur|der|den|ter|ten|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn)[ \xa0]+)*"
_TITLED = re.compile(rf"(?<!\w)({_TITLE})(?:\.[ \xa0]*|[ \xa0]+)(?:(?:Dr|Prof)(?:\.[ \xa0]*|[ \xa0]+))*{_SMALL}")
_NO_NAMES = {*TITLES["f"], *TITLES["m"], "Dr", "Prof", "Jr", "Sr", "II", "III", "IV"}
_WORD = re.compile(rf"[^\W\d_](?:[^\W\d_]|[{_MARKS}]|['’-](?!s\b)(?=[^\W\d_]))*")
_GAP = re.compile(rf"[ \xa0]+{_SMALL}")
_GAP_AFTER_INITIAL = re.compile(rf"\.?[ \xa0]*{_SMALL}")


def _script(word: str) -> str:
    return next((script for script, letters in SCRIPTS.items() if re.match(f"[{letters}]", word)), "latin")


def _name_at(text: str, place: int) -> list[tuple[int, str]]:
    """The words of the name that starts at a place: all capitalised words and initials in a row.

    Where a script has no capitals, nothing shows where a name ends: two words count.
    """
    words = []
    while (match := _WORD.match(text, place)) and match[0] not in _NO_NAMES:
        caseless = match[0][0].lower() == match[0][0].upper()
        if not (len(words) < 2 if caseless else match[0][0].isupper()):
            break
        if match[0] == "I" and text[match.end():match.end() + 1] != ".":
            break
        words.append((place, match[0]))
        gap = (_GAP if len(match[0]) > 1 else _GAP_AFTER_INITIAL).match(text, match.end())
        if not gap:
            break
        place = gap.end()
    return words


def _names(text: str) -> list[tuple[int, int, str, str]]:
    """(start, stop, kind, value) for each word of the titled names, wherever it stands in the text."""
    titled = [("f" if m[1] in TITLES["f"] else "m", _name_at(text, m.end())) for m in _TITLED.finditer(text)]
    kinds, found = {}, {}
    # Longer names come first: they tell which words are given names.
    for gender, words in sorted(titled, key=lambda t: -len(t[1])):
        for i, (start, word) in enumerate(words):
            if len(word) == 1 and word.isupper():
                found[start] = (start, start + 1, "initial", word)
            else:
                kinds.setdefault(word, f"given_{gender}" if i < len(words) - 1 else
                                 f"family_{gender}" if _script(word) == "cyrillic" else "family")
    if kinds:
        known = "|".join(re.escape(word) if _UNSPACED.match(word) and len(word) > 1 else rf"(?<!\w){re.escape(word)}(?![\w{_MARKS}])"
                         for word in sorted(kinds, key=len, reverse=True))
        for match in re.finditer(known, text):
            found[match.start()] = (*match.span(), kinds[match[0]], match[0])
    return list(found.values())


def _checksum_holds(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _cards(run: str) -> list[tuple[int, int]]:
    """Places of the card numbers in a run of digit groups, which may hold codes and dates beside them.

    The longest number that passes the checksum is taken. After the first group, a number starts
    only with a group of four digits or more, or many rows of small figures would look like cards.
    """
    groups, found, first = [m.span() for m in re.finditer(r"\d+", run)], [], 0
    while first < len(groups):
        start, following = groups[first][0], first + 1
        if not first or groups[first][1] - start >= 4:
            for last in range(min(first + 19, len(groups)) - 1, first - 1, -1):
                digits = re.sub(r"\D", "", run[start:groups[last][1]])
                if 13 <= len(digits) <= 19 and _checksum_holds(digits):
                    found.append((start, groups[last][1]))
                    following = last + 1
                    break
        first = following
    return found


def text_entities(text: str | None) -> list[dict]:
    """Entities in order of place, without overlaps; where two overlap, the earlier kind of PATTERNS stays, and names come last."""
    text, found = text or "", []
    for kind, pattern in _COMPILED:
        places = [match.span() for match in pattern.finditer(text)]
        if kind == "card":
            places = [(start + a, start + b) for start, stop in places for a, b in _cards(text[start:stop])]
        found += [(start, stop, kind, text[start:stop].lower() if kind == "email" else text[start:stop]) for start, stop in places]
    found += _names(text)
    if len(found) > 1:
        free, kept = bytearray(b"\1") * len(text), []  # places that no entity has taken yet
        for entity in found:
            start, stop = entity[:2]
            if free.find(0, start, stop) < 0:
                free[start:stop] = bytes(stop - start)
                kept.append(entity)
        found = kept
    return [dict(zip(("start", "stop", "kind", "value"), entity)) for entity in sorted(found)]


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The keyed replacement of one value: digits for digits, letters for letters, marks kept.

    Later attempts may add letters to addresses and names, and digits to numbers, so a crowded
    format can't run out.
    """
    pick = random.Random(hmac.new(key, f"{kind}\0{value}\0{attempt}".encode("utf-8", "surrogatepass"), hashlib.sha256).digest())
    extra = attempt // 4

    def alike(text: str) -> str:
        return "".join(pick.choice("0123456789") if c.isdigit() else pick.choice("abcdefghijklmnopqrstuvwxyz") if c.islower()
                       else pick.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c.isupper() else c for c in text)

    if kind == "email":
        local, domain = value.split("@")
        name, dot, top = domain.rpartition(".")
        return f"{alike(local + 'x' * extra)}@{alike(name)}{dot}{top}"
    if kind == "ip":  # after many clashes, with a port
        return ".".join(str(pick.randint(1, 254)) for _ in range(4)) + (f":{pick.randint(1024, 65535)}" if extra else "")
    if kind in ("card", "phone"):
        value = value[:1] + "0" * (attempt // 8) + value[1:] if kind == "card" else value + "0" * (attempt // 8)
    if kind == "card":
        digits = iter([*alike(re.sub(r"\D", "", value))[:-1], "?"])
        drawn = "".join(next(digits) if c.isdigit() else c for c in value)
        return next(d for d in (drawn.replace("?", str(n)) for n in range(10)) if _checksum_holds(re.sub(r"\D", "", d)))
    if kind == "phone":
        country = _COUNTRY.match(value)
        kept = country.end() if country else 0
        return value[:kept] + re.sub(r"\d", lambda d: pick.choice("23456789"), value[kept:])
    if kind == "initial":
        return alike(value)
    script = _script(value)
    if kind.startswith("given"):
        return pick.choice(GIVEN_NAMES[kind[-1], script]) + "".join(pick.choices(SYLLABLES[script], k=attempt))
    family = "".join(pick.choices(SYLLABLES[script], k=3 + attempt)).capitalize()
    return family + {"family_f": "ва", "family_m": "в"}.get(kind, "")


def _draw(key: bytes, attempt: int):
    @F.pandas_udf("string")
    def draw(kinds: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, key, attempt) for k, v in zip(kinds, values)], dtype=object)

    return draw


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, surrogate) for the distinct entities, no two alike and none equal to a real value.

    Initials are too few for that: they get any letter.
    """
    initials = entities.where("kind = 'initial'").select("kind", "value", _draw(key, 0)("kind", "value").alias("surrogate"))
    entities, settled = entities.where("kind <> 'initial'"), None
    waiting, attempt = entities, 0
    while True:
        drawn = materialize(waiting.select("kind", "value", _draw(key, attempt)("kind", "value").alias("surrogate")), "pii")
        used = entities.select(F.col("value").alias("surrogate"))
        if settled is not None:
            used = used.union(settled.select("surrogate"))
        free = drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("e")).join(used, "surrogate", "left_anti")
        free = free.select("e.kind", "e.value", "surrogate")
        settled = materialize(free if settled is None else settled.union(free), "pii")
        waiting = materialize(drawn.select("kind", "value").join(settled, ["kind", "value"], "left_anti"), "pii")
        if waiting.isEmpty():
            return settled.union(initials)
        attempt += 1


def replace_pii(documents: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text",
                count_col: str = "n_replaced") -> DataFrame:
    """All documents with their entities replaced, and how many there were; other columns stay.

    Each word of a name counts. Null and empty texts stay as they are. Only texts that may hold an entity are shuffled.
    """
    @F.pandas_udf("array<struct<start: int, stop: int, kind: string, value: string>>")
    def entities(texts: pd.Series) -> pd.Series:
        return pd.Series([text_entities(t) for t in texts])

    text = F.col(text_col)
    # Every text with an entity passes this cheap test.
    hinted = text.rlike("[@0-9]")
    for title in TITLES["f"] + TITLES["m"]:
        hinted |= text.contains(title)
    hinted = F.coalesce(hinted, F.lit(False))
    # A text is known by its hash, so repeated rows and ids need no key of their own.
    digest = F.sha2(text, 256)
    found = materialize(documents.where(hinted).select(text.alias("text")).select(F.sha2("text", 256).alias("_digest"),
                        entities("text").alias("found")).where("size(found) > 0").groupBy("_digest")
                        .agg(F.first("found").alias("found"))
                        .select("_digest", F.explode("found").alias("e")).select("_digest", "e.*"), "pii")
    chosen = assign_surrogates(materialize(found.select("kind", "value").distinct(), "pii"), key)
    edits = materialize(found.join(chosen, ["kind", "value"]).groupBy("_digest").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop", "surrogate")), asc=False).alias("_edits")), "pii")
    edited: Column = F.expr(f"aggregate(_edits, `{text_col}`, (t, e) -> overlay(t placing e.surrogate from e.start + 1 for e.stop - e.start))")
    changed = documents.where(hinted).withColumn("_digest", digest).join(edits, "_digest", "left")
    changed = changed.withColumn(text_col, F.when(F.col("_edits").isNull(), text).otherwise(edited)).withColumn(
        count_col, F.coalesce(F.size(F.col("_edits")), F.lit(0)).cast("long"))
    kept = documents.where(~hinted).withColumn(count_col, F.lit(0).cast("long"))
    return changed.select(kept.columns).unionByName(kept)
