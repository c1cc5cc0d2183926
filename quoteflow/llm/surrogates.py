"""Replacing personal data with keyed surrogates of the same type and format.

A surrogate is a keyed permutation of the original over all strings of its format: digits stay
digits, vowels stay vowels, each within its script; given names move within a list of the same
gender and script. As a permutation it cannot map two originals to one surrogate, and the same
original has the same surrogate in every document, so nobody is merged, split or left behind.
"""

from __future__ import annotations

import hashlib
import re
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.text import bounded_batches

#: Given names by script and gender; a name is exchanged for another of its own list.
GIVEN_NAMES = {
    ("latin", "female"): "Anna Maria Laura Julia Emma Sophie Claire Marie Camille Elena Carmen Lucia "
                         "Sarah Emily Alice Helen Ingrid Petra Sabine Isabel "
                         "Jennifer Mary Patricia Linda Elizabeth Barbara Susan Jessica Karen Lisa Nancy Betty "
                         "Margaret Sandra Ashley Kimberly Donna Michelle Carol Amanda Melissa Deborah Stephanie "
                         "Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha "
                         "Katherine Christine Rachel Olivia Hannah Charlotte Victoria Lauren Megan Jane Kate "
                         "Ursula Monika Andrea Claudia Susanne Birgit Heike Katrin Anja Silke Gabriele Renate "
                         "Brigitte Helga Martina Ute Stefanie Kerstin Lena Leonie Johanna Franziska Käthe "
                         "Nathalie Isabelle Sylvie Catherine Françoise Monique Valérie Sandrine Véronique Céline "
                         "Chloé Léa Manon Inès Aurélie Élodie Hélène Amélie Juliette Jeanne Nadine "
                         "Ana María Lucía Isabella Pilar Dolores Teresa Cristina Marta Paula Sofía Raquel Beatriz "
                         "Rocío Mónica Silvia Patrizia Inés Elisa Alba Nuria Yolanda Rosario Mercedes Sara",
    ("latin", "male"): "John James Peter Paul Thomas Michael David Pierre Louis Antoine Carlos Miguel "
                       "Pedro Hans Klaus Stefan Martin Robert William Henry "
                       "Richard Joseph Charles Christopher Daniel Matthew Anthony Mark Donald Steven Andrew "
                       "Kenneth Joshua Kevin Brian George Timothy Ronald Edward Jason Jeffrey Ryan Jacob Gary "
                       "Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory "
                       "Alexander Patrick Jack Dennis Jerry Tyler Aaron Adam Nathan Oliver Harry Simon Philip "
                       "Jürgen Wolfgang Andreas Uwe Günter Werner Manfred Helmut Frank Bernd Dieter Matthias "
                       "Florian Sebastian Tobias Jan Lukas Felix Maximilian Jonas Markus Karl Heinz Jörg Ralf "
                       "Jean Philippe Alain Bernard Nicolas Christophe Laurent Frédéric Éric Julien Sébastien "
                       "François Jacques Gérard André René Marcel Guillaume Mathieu Olivier Lucas Hugo Théo "
                       "José Antonio Juan Manuel Francisco Javier Luis Ángel Jesús Alejandro Rafael Fernando "
                       "Pablo Sergio Jorge Alberto Diego Álvaro Raúl Enrique Ramón Vicente Andrés Joaquín Iván",
    ("cyrillic", "female"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана",
    ("cyrillic", "male"): "Иван Пётр Алексей Дмитрий Сергей Николай Михаил Андрей",
    ("greek", "female"): "Μαρία Ελένη Κατερίνα Σοφία Άννα Δήμητρα",
    ("greek", "male"): "Γιώργος Νίκος Δημήτρης Κώστας Παύλος Ανδρέας",
}
KEY_CONF = "spark.quoteflow.surrogateKey"

#: Letters that may replace each other.
LETTER_CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
                  "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШ",
                  "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ")
HEX = "0123456789abcdef"
BLOCK = 256
#: Country codes of phone numbers, which stay.
COUNTRY = re.compile(r"(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
#: Words that introduce a name, listed or not.
INTRODUCTIONS = ("name is", "named", "nom est", "appelle", "Name ist", "heiße", "heißt", "nombre es", "llamo", "llama")
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Sr|Sra|Señor|Señora"

#: What follows a given name in the name of a place.
PLACES = "Station|Street|Road|Avenue|Lane|Park|Square|Bridge|Hospital|University|Platz|Straße|Allee|Bahnhof"

_given = "|".join(sorted(" ".join(GIVEN_NAMES.values()).split(), key=len, reverse=True))
_introduced = "|".join(f"(?<=\\b{words} )" for words in INTRODUCTIONS)
_capital = "[A-ZÀ-ÖØ-ÞΑ-ΩА-Я]"
ENTITY = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<secret>(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{30,}|sk-[\w-]{20,}|[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z]))"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<card>(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-]))"
    # Amounts in groups of three digits and rows of years look like phone numbers.
    r"|(?P<phone>(?<![\w.+])(?!(?:(?:\d{1,2}|[1-5]\d\d)(?:[. ]\d{3})+|(?:1\d|20)\d\d(?: (?:1\d|20)\d\d)+)(?![ .-]?\d))(?:(?:\+|00)[1-9](?:(?:[ ./-]|[ ]?\(|\)[ ]?)?\d){7,14}"
    r"|0[1-9](?:[ .-]?\d\d){4}|[6-9]\d\d(?:[ .-]\d\d){3}|0\d{2,4}[ /-]\d{5,8}"
    r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}(?:[ .-]?\d{2,4}){1,3})(?![\w-]))"
    r"|(?P<id>\b\d{3}-\d{2}-\d{4}\b)"
    rf"|(?P<person>\b(?={_capital})(?:(?:{TITLES})\.? (?:(?:{_given}) )?|(?:{_given})(?:[ -](?:{_given}))? (?:[A-Z]\. )?"
    rf"|(?=[A-ZÀ-ÖØ-Þ]{{2}})(?:{_given.upper()}) (?:[A-Z]\. )?"
    rf"|(?:{_introduced}){_capital}[\w'-]+ )(?!(?:{PLACES})\b){_capital}[\w'-]+(?: {_capital}[\w'-]+)?)")


class Surrogates:
    """Keyed, format-keeping replacements of entities in a text."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()
        self.given = {}
        for names in GIVEN_NAMES.values():
            ring = sorted(names.split(), key=lambda n: self._number("name", n))
            self.given |= dict(zip(ring, ring[1:] + ring[:1]))

    def _number(self, *parts) -> int:
        said = "\0".join(map(str, parts)).encode()
        return int.from_bytes(hashlib.blake2b(said, key=self.key, digest_size=64).digest())

    def permute(self, value: str, kind: str, classes=LETTER_CLASSES) -> str:
        """A permutation of all strings with this pattern of letter classes.

        A Feistel network over two halves read as mixed-radix numbers. Long strings are taken a
        block at a time, so the work stays in proportion to their length.
        """
        if len(value) > BLOCK:
            return "".join(self.permute(value[i:i + BLOCK], f"{kind}:{i}", classes)
                           for i in range(0, len(value), BLOCK))
        members = [next((c for c in classes if ch in c), None) for ch in value]
        places = [i for i, c in enumerate(members) if c]
        if not places:
            return value
        form = "".join(str(classes.index(c)) + "," if c else ch for c, ch in zip(members, value))
        halves = [places[::2], places[1::2]]
        sizes, numbers = [], []
        for half in halves:
            size, number = 1, 0
            for i in half:
                number = number * len(members[i]) + members[i].index(value[i])
                size *= len(members[i])
            sizes.append(size)
            numbers.append(number)
        for turn in range(8):
            own = turn % 2
            numbers[own] = (numbers[own] + self._number(kind, form, turn, numbers[1 - own])) % sizes[own]
        out = list(value)
        for half, number in zip(halves, numbers):
            for i in reversed(half):
                number, at = divmod(number, len(members[i]))
                out[i] = members[i][at]
        return "".join(out)

    def name(self, word: str) -> str:
        """Another name: listed ones stay in their list, and no other name may land there."""
        if word.isupper() and word.capitalize() in self.given:
            return self.given[word.capitalize()].upper()
        if word in self.given:
            return self.given[word]
        word = self.permute(word, "person")
        while word in self.given:  # taken by a listed name; walking on keeps the mapping one-to-one
            word = self.permute(word, "person")
        return word

    def surrogate(self, kind: str, value: str) -> str:
        """The replacement of one entity."""
        if kind == "email":
            name, _, domain = value.partition("@")
            host, _, top = domain.rpartition(".")
            return f"{self.permute(name, kind)}@{self.permute(host, 'domain')}.{top}"
        if kind == "ip":
            high, low = divmod(int.from_bytes(bytes(map(int, value.split(".")))), 1 << 16)
            for turn in range(8):
                high, low = low, high ^ self._number(kind, turn, low) % (1 << 16)
            return ".".join(map(str, (high << 16 | low).to_bytes(4)))
        if kind == "card":
            *body, last = re.sub(r"\D", "", value)
            new = self.permute("".join(body), kind)
            digits = iter(new + str((int(last) - _check_digit("".join(body)) + _check_digit(new)) % 10))
            return re.sub(r"\d", lambda _: next(digits), value)
        if kind == "phone" and (known := COUNTRY.match(value)):
            country = known[0]
            return country + self.permute(value[len(country):], kind)
        if kind == "iban":
            return value[:2] + self.permute(value[2:], kind)
        if kind == "secret":
            return self.permute(value, kind, (HEX,) if set(value) <= set(HEX) else LETTER_CLASSES)
        if kind == "person":
            return " ".join(w if re.fullmatch(rf"(?:{TITLES})\.?", w) else self.name(w)
                            for w in value.split(" "))
        return self.permute(value, kind)

    def replace(self, text: str) -> tuple[str, int]:
        """The text with all entities replaced, and how many there were."""
        entities = list(ENTITY.finditer(text))
        names = {w for m in entities if m.lastgroup == "person" for w in m[0].split(" ")
                 if len(w) > 2 and not re.fullmatch(rf"(?:{TITLES})\.?", w)}
        # A person met once is known by each of the names alone, before and after.
        alone = names and re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")\b")
        out, n, at = [], len(entities), 0
        for match in [*entities, None]:
            between = text[at:match.start() if match else len(text)]
            if alone:
                between, more = alone.subn(lambda m: self.name(m[0]), between)
                n += more
            out.append(between)
            if match:
                out.append(self.surrogate(match.lastgroup, match[0]))
                at = match.end()
        return "".join(out), n


def _check_digit(body: str) -> int:
    """The Luhn digit that completes a card number."""
    total = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(body))))
    return -total % 10


def with_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """The input's columns with personal data in ``text`` replaced, and ``n_entities``.

    A null text stays null with 0 entities, a text without personal data is unchanged. Repeated
    rows are changed alike; an empty table stays empty. Time grows with the length of a text. An input column named ``n_entities`` is replaced.
    """
    @F.pandas_udf("text string, n long")
    def change(texts: pd.Series) -> pd.DataFrame:
        own = Surrogates(key)
        return pd.DataFrame([(None, 0) if t is None else own.replace(t) for t in texts], columns=["text", "n"])

    names = [c for c in documents.columns if c.lower() != "n_entities"]
    return (bounded_batches(documents, *names).withColumn("changed_text", change("text"))
            .select(*(F.col("changed_text.text") if c == "text" else F.col(c) for c in names),
                    F.col("changed_text.n").alias("n_entities")))


def session_key(spark: SparkSession) -> str:
    """The secret in ``spark.quoteflow.surrogateKey``; without one, a new secret for each call.

    Who knows the key can undo the replacements, so there is no fixed default.
    """
    return spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)


def private_documents(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """Every document of the whole table with its personal data replaced."""
    documents = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    return with_surrogates(documents, key or session_key(spark))
