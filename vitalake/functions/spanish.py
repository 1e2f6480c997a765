"""Stems of Spanish word forms.

Endings come off in a fixed order: attached pronouns, endings that make nouns
and adjectives, verb endings, and last the vowel or plural that remains.  An
ending comes off only within a region of the word that leaves enough in front.
"""

from __future__ import annotations

import functools
import re

VOWELS = "aeiouáéíóúü"
PLAIN = str.maketrans("áéíóú", "aeiou")

PRONOUNS = "me se sela selo selas selos la le lo las les los nos".split()
BEFORE_PRONOUN = "iéndo ándo ár ér ír ando iendo ar er ir".split()

# Endings that form nouns and adjectives: what replaces them, and endings that then come off too.
FORMING = [
    ("anza anzas ico ica icos icas ismo ismos able ables ible ibles ista istas oso osa osos osas "
     "amiento amientos imiento imientos", "", ""),
    ("ador adora adores adoras ación aciones ante antes ancia ancias", "", "ic"),
    ("logía logías", "log", ""),
    ("ución uciones", "u", ""),
    ("encia encias", "ente", ""),
    ("mente", "", "ante able ible"),
    ("idad idades", "", "abil ic iv"),
    ("ivo iva ivos ivas", "", "at"),
]
AFTER_U = "ya ye yan yen yeron yendo yo yó yas yes yais yamos".split()
PARTICIPLE = "ado ada ados adas ido ida idos idas".split()
PRESENT = "en es éis emos".split()
VERBAL = (
    "ar er ir an as ís áis amos imos "
    "ando iendo "
    "aba abas ábamos abais aban ía ías íamos íais ían "
    "aste ó ió asteis aron iste isteis ieron "
    "ara aras áramos arais aran ase ases ásemos aseis asen "
    "iera ieras iéramos ierais ieran iese ieses iésemos ieseis iesen").split()
# Future and conditional follow the whole infinitive.
VERBAL += [v + e for v in ("ar", "er", "ir")
           for e in ("é", "ás", "á", "emos", "éis", "án", "ía", "ías", "íamos", "íais", "ían")]
LAST = "os a o á í ó e é".split()


def _ending(word: str, endings: list[str], start: int) -> str:
    """The longest of ``endings`` that ``word`` has at or after ``start``."""
    return max((e for e in endings if word.endswith(e) and len(word) - len(e) >= start), key=len, default="")


def _after_vowel(word: str, start: int) -> int:
    """Where the part after the first consonant that follows a vowel begins."""
    found = re.compile(f"[{VOWELS}][^{VOWELS}]").search(word, start)
    return found.end() if found else len(word)


def _verb_region(word: str) -> int:
    if len(word) < 3:
        return len(word)
    first, second = (c in VOWELS for c in word[:2])
    if second and not first:
        return 3
    for k in range(2, len(word)):
        if (word[k] in VOWELS) != second:
            return k + 1
    return len(word)


def _without_pronoun(word: str, region: int) -> str:
    pronoun = _ending(word, PRONOUNS, region)
    verb = word[:len(word) - len(pronoun)]
    before = _ending(verb, BEFORE_PRONOUN, region) if pronoun else ""
    if before:
        return verb[:len(verb) - len(before)] + before.translate(PLAIN)
    return verb if pronoun and verb.endswith("uyendo") else word


def _without_forming(word: str, near: int, far: int) -> str | None:
    """The word without an ending that forms nouns and adjectives; None if it has none."""
    if _ending(word, ["amente"], near):
        word = word[:-6]
        for endings in (("iv", "os", "ic", "ad"), ("at",)):
            more = _ending(word, list(endings), far)
            word = word[:len(word) - len(more)]
            if more != "iv":
                break
        return word
    fitting = [(e, new, more) for endings, new, more in FORMING for e in endings.split() if word.endswith(e)]
    if not fitting:
        return None
    ending, new, more = max(fitting, key=lambda f: len(f[0]))
    if len(word) - len(ending) < far:
        return None
    word = word[:len(word) - len(ending)] + new
    return word[:len(word) - len(_ending(word, more.split(), far))] if more else word


def _without_verbal(word: str, region: int) -> str:
    ending = _ending(word, AFTER_U, region)
    if ending and word[:-len(ending)].endswith("u"):
        return word[:-len(ending)]
    # A participle bears no accent, so "rápido" isn't one.
    plain = word == word.translate(PLAIN)
    ending = _ending(word, VERBAL + PRESENT + (PARTICIPLE if plain else []), region)
    word = word[:len(word) - len(ending)]
    return word[:-1] if ending in PRESENT and word.endswith("gu") else word


@functools.lru_cache(maxsize=1 << 16)
def stem(word: str) -> str:
    """The common stem of a lower-case word's forms, without accents.

    Accents help to tell endings apart, so give words as they are written.
    """
    region, near = _verb_region(word), _after_vowel(word, 0)
    far = _after_vowel(word, near)
    word = _without_pronoun(word, region)
    formed = _without_forming(word, near, far)
    word = _without_verbal(word, region) if formed is None else formed
    last = _ending(word, LAST, region)
    if last:
        word = word[:len(word) - len(last)]
        if last in "eé" and word.endswith("gu") and len(word) > region:
            word = word[:-1]
    return word.translate(PLAIN)
