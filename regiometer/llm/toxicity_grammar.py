"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps each token to its word class. Five transducers then process the classes in sequence,
each adding a tag and that tag's weight where its pattern matches. They are composed into a single
transducer that makes one transition per token.

To cover inflected insults, the lexicon may also hold stems: `idiot-` matches "idiots" and "idiotic".
"""

import re
from collections.abc import Container, Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple

from regiometer.llm.transducers import Arc, Transducer

# The grammar's closed word classes in English, German, French and Spanish, plus punctuation.
WORD_CLASSES = {
    "target": "you your yours yourself u du dich dir dein deine euch tu toi vous tú usted eres",
    "negation": "not no never nobody isn aren wasn don doesn didn won wouldn nicht kein keine nie "
    "niemals pas jamais nunca",
    "report": "said says told wrote called calls claimed quoted sagte sagt nannte dit disait "
    "dijo dice llamó",
    "intent": "will ll gonna going shall should want werde werden vais allons voy vamos",
    "harm": "kill murder hurt beat shoot stab strangle burn töten umbringen tuer frapper matar",
    "intensifier": "so such very really total complete utter absolute sehr très vraiment muy",
    "filler": "a an the is are am be was were re s t m to i at all that ein eine ist bist un une "
    "est es una",
    "quote": '" “ ” „ « »',
    "end": ". ! ? ; but aber mais pero",
}

# Built-in insults, recognised without labelled data.
COMMON_INSULTS = (
    "idiot moron imbecile stupid dumb jerk bastard asshole dummkopf connard idiota"
)

# Default multiplier that each pattern applies to its word's weight, before fitting on labels.
# "lone" applies when a text has exactly one match.
TAG_WEIGHTS = {
    "insult": 1.0,
    "intensified": 1.25,
    "threat": 1.0,
    "negated": 0.1,
    "reported": 0.2,
    "targeted": 2.0,
    "lone": 1.0,
}

# Minimum stem length and maximum suffix length, in characters.
SHORTEST_STEM, LONGEST_ENDING = 5, 4

_TOKEN = re.compile(r'\w+|[.!?;\n"“”„«»]')


class Symbol(NamedTuple):
    word_class: str
    tags: tuple[str, ...] = ()

    @property
    def is_abuse(self) -> bool:
        return "insult" in self.tags or "threat" in self.tags


class Clause(NamedTuple):
    """A token span from `start` to `end`, with its `(word, tags)` matches and total weight."""

    start: int
    end: int
    matches: list[tuple[str, tuple[str, ...]]]
    weight: float


def tokenise(text: str) -> list[str]:
    return _TOKEN.findall(text.lower())


def find_stem(word: str, lexicon: Container[str]) -> str | None:
    """Return the shortest stem of `word` in the lexicon, or None if there is none."""
    lengths = range(max(len(word) - LONGEST_ENDING, SHORTEST_STEM), len(word) + 1)
    return next((stem for n in lengths if (stem := f"{word[:n]}-") in lexicon), None)


def _build_tagged_arc(
    weights: Mapping[str, float], next_state: object, symbol: Symbol, *tags: str
) -> Arc:
    weight = reduce(lambda product, tag: product * weights[tag], tags, 1.0)
    return Arc(next_state, symbol._replace(tags=symbol.tags + tags), weight)


def _build_insult_arc(
    weights: Mapping[str, float], intensified: bool, symbol: Symbol
) -> Arc:
    """Tag an insult, marking it as intensified if it directly follows an intensifier."""
    if symbol.word_class == "slur":
        return _build_tagged_arc(
            weights, False, symbol, "insult", *["intensified"] * intensified
        )
    return Arc(symbol.word_class == "intensifier", symbol)


def _threat_transition(
    weights: Mapping[str, float], intended: bool, symbol: Symbol
) -> Arc:
    """Tag a harm verb as a threat if it follows an intent word."""
    if symbol.word_class == "harm" and intended:
        return _build_tagged_arc(weights, False, symbol, "threat")
    in_scope = intended and symbol.word_class in (
        "filler",
        "negation",
        "target",
        "intensifier",
    )
    return Arc(in_scope or symbol.word_class == "intent", symbol)


def _negation_transition(
    weights: Mapping[str, float], negated: bool, symbol: Symbol
) -> Arc:
    """Tag abuse as negated if only function words separate it from a preceding negation."""
    if symbol.is_abuse and negated:
        return _build_tagged_arc(weights, True, symbol, "negated")
    in_scope = negated and symbol.word_class in ("filler", "intent", "intensifier")
    return Arc(in_scope or symbol.word_class == "negation", symbol)


def _reported_speech_transition(
    weights: Mapping[str, float], voice: str, symbol: Symbol
) -> Arc:
    """Tag abuse as reported from a reporting verb until the end of the clause or quotation."""
    if symbol.is_abuse and voice != "own":
        return _build_tagged_arc(weights, voice, symbol, "reported")
    transitions = {
        ("own", "report"): "reported",
        ("reported", "quote"): "quoted",
        ("reported", "end"): "own",
        ("quoted", "quote"): "own",
    }
    is_line_end = symbol.word_class == "line_end"
    return Arc(
        "own" if is_line_end else transitions.get((voice, symbol.word_class), voice),
        symbol,
    )


def _target(weights: Mapping[str, float], addressed: bool, symbol: Symbol) -> Arc:
    """Tag a clause that addresses someone as targeted; its closing arc weights the whole clause."""
    if symbol.word_class in ("end", "line_end"):
        return _build_tagged_arc(weights, False, symbol, *["targeted"] * addressed)
    return Arc(addressed or symbol.word_class == "target", symbol)


class ToxicityGrammar:
    """The composed transducer. Entries in `word_weights` with no word class default to "slur"."""

    def __init__(
        self, word_weights: Mapping[str, float], tag_weights: Mapping[str, float]
    ):
        closed_classes = {
            word: name for name, words in WORD_CLASSES.items() for word in words.split()
        }
        word_classes = (
            dict.fromkeys(word_weights, "slur") | closed_classes | {"\n": "line_end"}
        )
        initial_states = {
            _build_insult_arc: False,
            _threat_transition: False,
            _negation_transition: False,
            _reported_speech_transition: "own",
            _target: False,
        }
        stages = [
            Transducer(state, partial(step, tag_weights))
            for step, state in initial_states.items()
        ]
        self._word_weights = dict(word_weights)
        self._symbols = {word: Symbol(name) for word, name in word_classes.items()}
        self._openings = {
            entry[:SHORTEST_STEM] for entry in word_weights if entry.endswith("-")
        }
        self._other = Symbol("other")
        alphabet = {*self._symbols.values(), self._other}
        self._arcs = reduce(Transducer.compose, stages).tabulate(alphabet)

    def clauses(self, tokens: list[str]) -> Iterator[Clause]:
        """Yield the clauses that contain an insult or a threat."""
        unique_tokens = set(tokens)
        if stems := self._stems(unique_tokens):
            tokens = [stems.get(token, token) for token in tokens]
        elif self._word_weights.keys().isdisjoint(unique_tokens):
            return
        state, start, matches, weight = 0, 0, [], 0.0
        for pos, token in enumerate([*tokens, "\n"]):
            state, output, factor = self._arcs[state][
                self._symbols.get(token, self._other)
            ]
            if output.word_class in ("end", "line_end"):
                if matches:
                    clause_matches = [
                        (word, tags + output.tags) for word, tags in matches
                    ]
                    yield Clause(start, pos, clause_matches, weight * factor)
                start, matches, weight = pos + 1, [], 0.0
            elif output.tags and token in self._word_weights:
                matches.append((token, output.tags))
                weight += self._word_weights[token] * factor

    def _stems(self, words: set[str]) -> dict[str, str]:
        """Return a word-to-stem mapping for words that match the lexicon only by stem."""
        candidates = (word for word in words if word[:SHORTEST_STEM] in self._openings)
        unknown = (word for word in candidates if word not in self._symbols)
        return {
            word: stem
            for word in unknown
            if (stem := find_stem(word, self._word_weights))
        }
