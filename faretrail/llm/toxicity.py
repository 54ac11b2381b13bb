"""Score toxicity by matching clauses against a weighted finite-state grammar.

The grammar (see :mod:`faretrail.llm.grammar`) and its function words are fixed. Insults vary by language and
community, so apart from a few seed terms they are learnt from labelled documents. A document's evidence is
-log p, where p is the probability that none of its matched clauses is abusive. It is calibrated on the same labels.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode_outer

from faretrail.llm import grammar, lexicon
from faretrail.llm.frames import text_udf, workspace
from faretrail.llm.text import Tokens, raw_bytes
from faretrail.llm.training import SampleLimits, calibrate, labelled_sample, sigmoid
from faretrail.runtime import WorkArea

TOXICITY_SAMPLE = SampleLimits(examples=20_000, characters=80_000_000)

# The closed word classes in English, German, French and Spanish.
FUNCTION_WORDS = {
    grammar.HARM: "kill hurt beat stab shoot strangle punch destroy töten umbringen tuer frapper matar golpear",
    grammar.INTENT: "will ll shall gonna going should werde werden vais allons voy vamos",
    grammar.TARGET: "you your yours yourself u du dich dir ihr euch tu toi vous tú eres usted",
    grammar.NEGATION: "not no never nor hardly nicht kein keine nie pas jamais nunca",
    grammar.REPORT: "said says told called calls wrote claimed shouted sagte nannte dit traité dijo llamó",
    grammar.PAUSE: "but aber sondern mais pero",
}
# Seed insults that need no labels. They score just below toxic on their own, and as toxic when aimed at someone.
SEED_INSULTS = "idiot moron imbecile cretin stupid dumb jerk bastard dummkopf trottel imbécile crétin idiota imbécil"
SEED_STRENGTH = -0.5

_FAMILY_SEEDS = range(3)
_MARK_PATTERNS = {grammar.PAUSE: "[,:()–—]", grammar.QUOTE: '["“”„«»]'}
_MATCH_SCHEMA = "evidence double, n_clauses long, n_tokens long"


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar, lower-case ``insults`` with their log odds, ``stems`` for unseen insults, and calibration weights.

    The defaults work without training.
    """

    patterns: grammar.Grammar = grammar.Grammar()
    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS.split(), SEED_STRENGTH)
    )
    stems: Sequence[str] = ()
    calibration: Sequence[float] = (4.0, 0.0, -3.0)

    def assess(self) -> Column:
        """Return a struct of the full text's toxicity probability (``score``) and matched clause count (``n_clauses``).

        Only the ``text`` column is read. Null or empty text has no clauses and gets the baseline score, and
        identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.StructArray:
            matches = self.match(texts)
            return pc.make_struct(
                self.scores(matches),
                matches.field("n_clauses"),
                field_names=["score", "n_clauses"],
            )

        return text_udf(score_batch, "score double, n_clauses long")

    def match(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's evidence, matched clause count and token count. Parse only clauses with a candidate head."""
        tokens = Tokens.words(texts, with_marks=True)
        symbols, strengths = self._classify(tokens)
        boundaries = _clause_boundaries(tokens)
        head_positions = np.flatnonzero(
            (symbols == grammar.INSULT) | (symbols == grammar.HARM)
        )
        clause_indices = np.unique(
            np.searchsorted(boundaries, head_positions, side="right") - 1
        )
        best_weight = grammar.matcher(self.patterns).best_weight
        spans = map(slice, boundaries[clause_indices], boundaries[clause_indices + 1])
        weights = [
            best_weight(symbols[span].tolist(), strengths[span].tolist())
            for span in spans
        ]
        text_indices = tokens.owners[boundaries[clause_indices]]
        columns = {
            "evidence": np.bincount(
                text_indices, np.logaddexp(0, weights), len(texts)
            ).astype(float),
            "n_clauses": np.bincount(text_indices, minlength=len(texts)),
            "n_tokens": np.diff(tokens.bounds),
        }
        return pa.record_batch(columns).to_struct_array()

    def scores(self, matches: pa.StructArray) -> np.ndarray:
        """Return the calibrated probability for each result of :meth:`match`."""
        return sigmoid(_calibration_inputs(matches) @ self.calibration)

    def _classify(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's grammar symbol and its strength as a clause head."""
        words = pc.utf8_lower(tokens.vocabulary)
        strengths = np.full(len(words), -math.inf)
        for length in set(map(len, self.stems)):
            strengths[_is_in(pc.utf8_slice_codeunits(words, 0, length), self.stems)] = (
                lexicon.UNSEEN_STRENGTH
            )
        insult_indices = (
            pc.index_in(words, value_set=pa.array(list(self.insults), words.type))
            .fill_null(-1)
            .to_numpy()
        )
        strengths[insult_indices >= 0] = np.fromiter(self.insults.values(), float)[
            insult_indices[insult_indices >= 0]
        ]
        symbols = np.where(np.isfinite(strengths), grammar.INSULT, grammar.WORD).astype(
            np.int8
        )
        for symbol, class_words in FUNCTION_WORDS.items():
            symbols[_is_in(words, class_words.split())] = symbol
        for symbol, pattern in _MARK_PATTERNS.items():
            symbols[_contains_pattern(words, pattern)] = symbol
        strengths = np.where(symbols == grammar.INSULT, strengths, 0)[tokens.codes]
        symbols = symbols[tokens.codes]
        is_contracted_not = (
            _is_in(words, ["'", "’"])[tokens.codes[:-1]]
            & _is_in(words, ["t"])[tokens.codes[1:]]
        )
        symbols[1:][
            is_contracted_not & (np.diff(tokens.owners) == 0)
        ] = grammar.NEGATION
        return symbols, strengths


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = TOXICITY_SAMPLE
) -> ToxicityModel:
    """Train on a sample, capped by ``limits``, of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Only words from that sample are learnt. If there are no labelled documents, the model keeps its defaults.
    """
    model = ToxicityModel()
    with workspace(documents.sparkSession) as work_area:
        sample_df = _deduplicate_sample(
            labelled_sample(documents, labels, "toxic", limits, work_area), work_area
        )
        insults, stems = lexicon.learn_insults(sample_df, model.insults, work_area)
        model = replace(model, insults={**model.insults, **insults}, stems=stems)
        matches = sample_df.select(
            "example", "label", text_udf(model.match, _MATCH_SCHEMA).alias("own")
        ).toArrow()
    matches = matches.sort_by("example")
    features = _calibration_inputs(matches["own"].combine_chunks())
    is_toxic = matches["label"].to_numpy().astype(bool)
    return replace(
        model,
        calibration=calibrate(
            features, is_toxic, np.array(model.calibration), stiffness=1.0
        ).tolist(),
    )


def _deduplicate_sample(sample_df: DataFrame, work_area: WorkArea) -> DataFrame:
    """Keep one example per group of near-duplicates, so their shared rare words are not learnt as insults."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        tokens = Tokens.words(texts)
        return pa.array(
            np.column_stack([tokens.families(seed) for seed in _FAMILY_SEEDS]).tolist()
        )

    representatives_df = work_area.materialize(
        sample_df.select(
            "example",
            "label",
            text_udf(compute_signatures, "array<long>").alias("families"),
        )
        .withColumn("family", explode_outer("families"))
        .withColumn(
            "first", F.min("example").over(Window.partitionBy("family", "label"))
        )
        .groupBy("example")
        .agg(F.min("first").alias("first"))
        .filter("example = first")
    )
    return sample_df.join(broadcast(representatives_df), "example", "left_semi")


def _calibration_inputs(matches: pa.StructArray) -> np.ndarray:
    """Build the feature matrix: log1p of the evidence, log1p of the length in hundreds of tokens, and an intercept."""
    evidence = matches.field("evidence").to_numpy()
    token_counts = matches.field("n_tokens").to_numpy()
    return np.column_stack(
        [np.log1p(evidence), np.log1p(token_counts / 100), np.ones(len(matches))]
    )


def _is_in(words: pa.Array, values: Sequence[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(values, words.type)).to_numpy(zero_copy_only=False)


def _contains_pattern(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def _clause_boundaries(tokens: Tokens) -> np.ndarray:
    """Return the token offsets that delimit clauses: text boundaries, line breaks and terminal punctuation."""
    line_starts = np.searchsorted(
        tokens.byte_starts, np.flatnonzero(raw_bytes(tokens.texts)[0] == ord("\n"))
    )
    is_boundary = np.concatenate(
        [[True], _contains_pattern(tokens.vocabulary, "[.!?;…。]")[tokens.codes]]
    )
    is_boundary[tokens.bounds] = is_boundary[line_starts] = True
    return np.flatnonzero(is_boundary)
