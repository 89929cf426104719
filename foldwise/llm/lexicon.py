"""A weighted lexicon of abusive terms and a matcher that handles obfuscated spellings."""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

from foldwise.llm.batches import CodePointMapper, to_code_points


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases that suppress matches, and the logit of a clean text.

    Terms and phrases match whole words. A leading or trailing `*` is a wildcard that removes the
    word boundary on that side, which also supports scripts written without spaces.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


# Common English insults and profanity; the mild ones also have everyday meanings.
_STRONG_TERMS = """asshole*, bastard*, bitch*, cretin*, dickhead*, dumbass*, *fuck*, go die, idiot*,
    imbecile*, jackass*, kill yourself, moron*, piece of shit, scum, scumbag*, slut*, whore*"""
_MILD_TERMS = """clown, creep, disgusting, dumb, freak, garbage, hate you, jerk, loser, losers,
    pathetic, shit*, shut up, stupid, trash, ugly, useless, worthless"""
# Harmless phrases that contain one of those terms.
_EXCEPTION_PHRASES = """circus clown, clown fish, dumb luck, freak accident, garbage collect*,
    idiot proof, jerk chicken, knee jerk, pond scum, scope creep, shitake, soap scum, trash bag*,
    trash bin*, trash can, trash cans, ugly duckling"""


def _parse_terms(raw_terms: str) -> list[str]:
    return [term.strip() for term in raw_terms.split(",")]


ENGLISH_ABUSE_LEXICON = Lexicon(
    dict.fromkeys(_parse_terms(_STRONG_TERMS), 45.0)
    | dict.fromkeys(_parse_terms(_MILD_TERMS), 28.0),
    tuple(_parse_terms(_EXCEPTION_PHRASES)),
)

# Map Cyrillic, Greek and phonetic letters to the Latin letters they resemble in upper or lower case.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјԁԛԝ" "αβεικνορτυχ" "ıɑɡ",
    "abekmhopctyxsijdqw" "abeikvoptux" "iag",
)
# Leetspeak digits and symbols. The digit 1 is not translated, so it can match both i and l.
_LEET_TRANSLATION = str.maketrans("0345789@$!", "oeastbgasi")
_LEET_PATTERN = re.compile(r"[0-9@$!][0-9@$!]*")
_LEET_SYMBOLS = "@$!"
_LEET_SYMBOLS_TO_SPACES = str.maketrans(_LEET_SYMBOLS, " " * len(_LEET_SYMBOLS))
_INVISIBLE = 0


class TextNormalizer:
    """Normalizes case, width, styled letters, homoglyphs, invisible characters and leetspeak."""

    def __init__(self) -> None:
        self._folded = CodePointMapper(_normalize_character)

    def __call__(self, text: str) -> list[str]:
        """Return the normalized words, preserving accents and numbers not adjacent to a letter."""
        code_points = self._folded(
            to_code_points(f" {unicodedata.normalize('NFKC', text)} ")
        )
        visible_text = (
            code_points[code_points != _INVISIBLE].tobytes().decode("utf-32-le")
        )
        return _LEET_PATTERN.sub(_decode_leetspeak, visible_text).split()


class LexiconMatcher:
    """Matches a lexicon's terms and exception phrases with a single Aho-Corasick automaton.

    The automaton runs on skeletons: strings with accents stripped and i, l and 1 mapped to the
    same letter. Each candidate match is then verified against the normalized text, which may add
    accents to a term but must not omit any.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        self._fold = TextNormalizer()
        self._skeletons = CodePointMapper(_to_skeleton_character)
        entries_by_skeleton = defaultdict(list)
        for phrases, is_term in ((lexicon.weights, True), (lexicon.exceptions, False)):
            for phrase in phrases:
                if normalized := " ".join(self._fold(phrase)):
                    pattern = (
                        " " * (phrase[0] != "*")
                        + normalized
                        + " " * (phrase[-1] != "*")
                    )
                    entries_by_skeleton[self._skeleton(pattern)].append(
                        (pattern, phrase, is_term)
                    )
        self._automaton = ahocorasick.Automaton()
        for skeleton, entries in entries_by_skeleton.items():
            self._automaton.add_word(skeleton, entries)
        self._automaton.make_automaton()

    def __call__(self, text: str) -> tuple[int, Counter[str]]:
        """Return the word count and the number of matches per term outside exception phrases."""
        words = self._fold(text)
        if not len(self._automaton):
            return len(words), Counter()
        normalized = f" {' '.join(words)} "
        matches = []
        for end, entries in self._automaton.iter(self._skeleton(normalized)):
            for pattern, phrase, is_term in entries:
                start = end + 1 - len(pattern)
                if all(map(_character_matches, normalized[start : end + 1], pattern)):
                    matches.append((start + (pattern[0] == " "), is_term, end, phrase))
        counts, exception_end = Counter(), -2
        for _, is_term, end, phrase in sorted(matches):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end - (normalized[end] == " ") > exception_end:
                counts[phrase] += 1
        return len(words), counts

    def _skeleton(self, normalized: str) -> str:
        return self._skeletons(to_code_points(normalized)).tobytes().decode("utf-32-le")


def _normalize_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return _INVISIBLE
    if category[0] in "LMN" or character in _LEET_SYMBOLS:
        return ord(character.lower()[0].translate(_HOMOGLYPHS))
    return ord(" ")


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a run's digits if it is adjacent to a letter, and its symbols if a letter follows."""
    if run.string[run.end()].isalpha():
        return run[0].translate(_LEET_TRANSLATION)
    digits = run[0].translate(_LEET_SYMBOLS_TO_SPACES)
    return (
        digits.translate(_LEET_TRANSLATION)
        if run.string[run.start() - 1].isalpha()
        else digits
    )


def _strip_accent(character: str) -> str:
    base, *marks = unicodedata.normalize("NFD", character)
    return base if all(map(unicodedata.combining, marks)) else character


def _to_skeleton_character(character: str) -> int:
    base = _strip_accent(character)
    return ord("i" if base in "l1" else base)


def _character_matches(seen: str, wanted: str) -> bool:
    return seen in (wanted, "1") or _strip_accent(seen) == wanted
