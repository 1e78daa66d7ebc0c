"""Search criteria: (vocabulary, code) pairs with a strategy and a rule.

A criterion names a code in a vocabulary, for instance ``("ICD10CM", "E11")``.
Criteria come either as pairs or as the two delimited texts a user types:
commas separate vocabulary groups and semicolons separate the codes of one
group, so ``vocabularies="ATC, ICD10CM"`` with ``codes="A01A, K50;K51"`` means
ATC A01A, ICD10CM K50 and ICD10CM K51.  When only one vocabulary is given it
applies to every comma-separated code (``"ICD10CM"`` with ``"I10, I20.1"``).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

STRATEGIES = ("mapped", "direct")
RULES = ("or", "and")

CRITERIA_DDL = "vocabularies string, codes string"


def _groups(text: str) -> list[str]:
    """The comma-separated items of a text; a comma that ends it adds none."""
    items = [item.strip() for item in text.split(",")]
    return items[:-1] if len(items) > 1 and not items[-1] else items


def criteria_from_text(vocabularies: str, codes: str) -> list[tuple[str, str]]:
    """Unpack the typed form into trimmed, de-duplicated (vocabulary, code) pairs.

    A text with a single item serves every item of the other.
    """
    vocab_groups, code_groups = _groups(vocabularies), _groups(codes)
    if len(vocab_groups) == 1:
        vocab_groups = vocab_groups * len(code_groups)
    elif len(code_groups) == 1:
        code_groups = code_groups * len(vocab_groups)
    if len(vocab_groups) != len(code_groups):
        raise ValueError(
            f"{len(vocab_groups)} vocabulary groups but {len(code_groups)} code groups: "
            "commas separate groups, semicolons separate codes inside a group"
        )
    pairs: list[tuple[str, str]] = []
    for vocab, group in zip(vocab_groups, code_groups):
        for code in group.split(";"):
            pairs.append((vocab, code))
    return normalise_pairs(pairs)


def normalise_pairs(pairs: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    """Trim each item, keep case, drop empty items and repeated pairs (first order kept)."""
    seen: set[tuple[str, str]] = set()
    out: list[tuple[str, str]] = []
    for vocab, code in pairs:
        item = (str(vocab).strip(), str(code).strip())
        if not item[0] or not item[1] or item in seen:
            continue
        seen.add(item)
        out.append(item)
    return out


@dataclass(frozen=True)
class Criteria:
    """One side of a cohort definition.

    ``strategy`` 'mapped' searches the standard concepts reached through the
    vocabulary (synonyms and descendants); 'direct' searches the recorded
    source concept only.  ``rule`` 'or' keeps persons meeting any pair, 'and'
    persons meeting every mapped pair.  Both are case-insensitive.
    """

    pairs: tuple[tuple[str, str], ...]
    strategy: str = "mapped"
    rule: str = "or"
    _checked: bool = field(default=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "pairs", tuple(normalise_pairs(self.pairs)))
        strategy = str(self.strategy).strip().lower()
        rule = str(self.rule).strip().lower()
        if strategy not in STRATEGIES:
            raise ValueError(f"strategy must be one of {STRATEGIES}, got {self.strategy!r}")
        if rule not in RULES:
            raise ValueError(f"rule must be one of {RULES}, got {self.rule!r}")
        object.__setattr__(self, "strategy", strategy)
        object.__setattr__(self, "rule", rule)

    @classmethod
    def from_text(cls, vocabularies: str, codes: str, strategy: str = "mapped",
                  rule: str = "or") -> "Criteria":
        return cls(tuple(criteria_from_text(vocabularies, codes)), strategy, rule)

    @classmethod
    def of(cls, criteria: "Criteria | Iterable[tuple[str, str]]", strategy: str = "mapped",
           rule: str = "or") -> "Criteria":
        if isinstance(criteria, Criteria):
            return criteria
        return cls(tuple(criteria), strategy, rule)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The pairs as a small DataFrame (vocabularies, codes)."""
        return spark.createDataFrame(list(self.pairs), CRITERIA_DDL)

    @property
    def vocabularies_text(self) -> str:
        return ", ".join(v for v, _ in self.pairs)

    @property
    def codes_text(self) -> str:
        return ", ".join(c for _, c in self.pairs)
