"""Reference SQL for the ready-made runs of :mod:`cohortlens.plans.standard`.

Plain SQL over the data-model tables (registered as views under their own
names), written independently of the DataFrame code, with the same
demonstration criteria.  Each constant below states what one run returns and
is named for what it computes; :func:`reference_sql` maps run names to them,
so the tests can check every DataFrame plan against it in DuckDB.  Runs whose
result is approximate or left partly open (sketch-based estimates, the
de-duplicated condition table) have no entry.
"""

from __future__ import annotations

from cohortlens.plans import standard as S
from cohortlens.schema import DOMAINS, REQUIRED_TABLES, TABLE_COLUMNS, TABLE_KEYS

SIX = "('Condition', 'Observation', 'Measurement', 'Drug', 'Device', 'Procedure')"
VALID = "(invalid_reason IS NULL OR invalid_reason = '')"


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _values(pairs) -> str:
    seen, rows = set(), []
    for v, c in pairs:
        item = (v.strip(), c.strip())
        if item[0] and item[1] and item not in seen:
            seen.add(item)
            rows.append(f"({_lit(item[0])}, {_lit(item[1])})")
    return "SELECT * FROM (VALUES " + ", ".join(rows) + ") t(vocabularies, codes)"


def _registry_filter(dom: str = "domain_id", voc: str = "vocabulary_id") -> str:
    parts = []
    for d in DOMAINS:
        likes = " OR ".join(f"{voc} LIKE '%{s}%'" for s in d.standard_vocabularies)
        parts.append(f"({dom} = '{d.name}' AND ({likes}))")
    return "(" + " OR ".join(parts) + ")"


def _vocab_ctes(p: str, pairs) -> list[str]:
    """CTEs {p}crit, {p}mapped, {p}seeds_all, {p}seeds, {p}search, {p}direct."""
    return [
        f"{p}crit AS ({_values(pairs)})",
        f"{p}mapped AS (SELECT c.codes, c.vocabularies, v.concept_id, v.concept_name, v.domain_id, "
        f"v.vocabulary_id, v.concept_class_id FROM {p}crit c JOIN valid v "
        f"ON v.vocabulary_id = c.vocabularies AND v.concept_code = c.codes)",
        f"{p}seeds_all AS (SELECT vocabularies, codes, domain_id AS criterion_domain, concept_id AS seed "
        f"FROM {p}mapped UNION SELECT m.vocabularies, m.codes, m.domain_id, s.concept_id_2 "
        f"FROM {p}mapped m JOIN synrel s ON s.concept_id_1 = m.concept_id)",
        f"{p}seeds AS (SELECT vocabularies, codes, domain_id AS criterion_domain, concept_id AS seed "
        f"FROM {p}mapped UNION SELECT m.vocabularies, m.codes, m.domain_id, s.concept_id_2 "
        f"FROM {p}mapped m JOIN synrel s ON s.concept_id_1 = m.concept_id "
        f"WHERE s.concept_id_2 IN (SELECT concept_id FROM valid))",
        f"{p}reached AS (SELECT vocabularies, codes, criterion_domain, seed AS concept_id FROM {p}seeds "
        f"UNION SELECT s.vocabularies, s.codes, s.criterion_domain, a.descendant_concept_id "
        f"FROM {p}seeds s JOIN concept_ancestor a ON a.ancestor_concept_id = s.seed)",
        f"{p}search AS (SELECT r.vocabularies, r.codes, r.criterion_domain, v.domain_id, r.concept_id "
        f"FROM {p}reached r JOIN valid v ON v.concept_id = r.concept_id WHERE {_registry_filter('v.domain_id', 'v.vocabulary_id')})",
        f"{p}direct AS (SELECT DISTINCT vocabularies, codes, domain_id, concept_id FROM {p}mapped "
        f"WHERE domain_id IN {SIX})",
    ]


BASE_CTES = [
    f"valid AS (SELECT * FROM concept WHERE {VALID})",
    f"synrel AS (SELECT concept_id_1, concept_id_2, relationship_id FROM concept_relationship "
    f"WHERE {VALID} AND (relationship_id = 'Maps to' OR relationship_id LIKE '%- RxNorm%' "
    f"OR relationship_id LIKE '%- SNOMED%'))",
]


def _hits(p: str, strategy: str, by_criterion: bool = False) -> str:
    """Record rows hitting {p}: (domain_id, person_id, concept_id, start[, vocabularies, codes])."""
    parts = []
    for d in DOMAINS:
        match = d.concept_column if strategy == "mapped" else d.source_concept_column
        cs = f"{p}search" if strategy == "mapped" else f"{p}direct"
        cond = f"s.domain_id = '{d.name}'"
        if by_criterion and strategy == "mapped":
            cond += f" AND s.criterion_domain = '{d.name}'"
        if by_criterion:
            parts.append(
                f"SELECT DISTINCT '{d.name}' AS domain_id, t.person_id, s.vocabularies, s.codes "
                f"FROM {d.table} t JOIN {cs} s ON s.concept_id = t.{match} AND {cond}")
        else:
            parts.append(
                f"SELECT '{d.name}' AS domain_id, t.person_id, t.{d.concept_column} AS concept_id, "
                f"t.{d.start_column} AS start FROM {d.table} t "
                f"WHERE t.{match} IN (SELECT concept_id FROM {cs} s WHERE {cond})")
    return " UNION ALL ".join(parts)


def _side(p: str, strategy: str, rule: str) -> str:
    """SELECT of the distinct persons meeting side {p}."""
    if rule == "or":
        return f"SELECT DISTINCT person_id FROM ({_hits(p, strategy)}) h"
    return (f"SELECT person_id FROM (SELECT DISTINCT person_id, vocabularies, codes FROM "
            f"({_hits(p, strategy, True)}) h) m GROUP BY person_id HAVING count(*) = "
            f"(SELECT count(*) FROM (SELECT DISTINCT vocabularies, codes FROM {p}mapped) n)")


def _with(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _q(body: str, *sides) -> str:
    ctes = list(BASE_CTES)
    for p, pairs in sides:
        ctes += _vocab_ctes(p, pairs)
    return _with(ctes, body)


def _cohort_ctes() -> list[str]:
    ctes = list(BASE_CTES) + _vocab_ctes("i_", S.INCLUDE) + _vocab_ctes("x_", S.EXCLUDE)
    ctes.append(f"inc AS ({_side('i_', 'mapped', 'or')})")
    ctes.append(f"exc AS ({_side('x_', 'mapped', 'or')})")
    ctes.append("cohort AS (SELECT person_id FROM inc WHERE person_id NOT IN "
                "(SELECT person_id FROM exc))")
    return ctes


def _demographics(persons: str | None) -> str:
    def name(label: str, col: str) -> str:
        return (f"CASE WHEN p.{col} IS NULL OR p.{col} = 0 THEN 'Unknown' "
                f"ELSE coalesce(d_{label}.concept_name, 'Unknown') END AS \"{label}\"")
    joins = " ".join(
        f"LEFT JOIN (SELECT concept_id, concept_name FROM valid WHERE domain_id = '{label}') d_{label} "
        f"ON d_{label}.concept_id = p.{col}"
        for label, col in (("Gender", "gender_concept_id"), ("Race", "race_concept_id"),
                           ("Ethnicity", "ethnicity_concept_id")))
    where = f"WHERE p.person_id IN (SELECT person_id FROM {persons})" if persons else ""
    return (f"SELECT p.person_id, p.birth_datetime, p.year_of_birth, "
            f"CAST({S.AS_OF_YEAR} - p.year_of_birth AS INTEGER) AS age, "
            f"{name('Gender', 'gender_concept_id')}, {name('Race', 'race_concept_id')}, "
            f"{name('Ethnicity', 'ethnicity_concept_id')}, dd.death_date, "
            f"CASE WHEN dd.death_date IS NULL THEN 'Alive' ELSE 'Deceased' END AS \"Status\" "
            f"FROM person p {joins} LEFT JOIN (SELECT person_id, min(death_date) AS death_date "
            f"FROM death GROUP BY person_id) dd ON dd.person_id = p.person_id {where}")


def _summary(demo: str) -> str:
    return (f"SELECT count(*) AS n, round(avg(age), 3) AS mean_age, "
            f"round(median(age), 3) AS median_age, round(stddev_samp(age), 3) AS sd_age "
            f"FROM ({demo}) d")


def _breakdown(demo: str) -> tuple[str, str]:
    """(CTE naming the demographics rows ``demo``, SELECT of the breakdown)."""
    parts = " UNION ALL ".join(
        f"SELECT '{v}' AS variable, \"{v}\" AS value FROM demo" for v in
        ("Status", "Gender", "Race", "Ethnicity"))
    return (f"demo AS ({demo})",
            f"SELECT variable, value, count(*) AS n, count(*) / (SELECT count(*) FROM demo) "
            f"AS proportion FROM ({parts}) s GROUP BY variable, value")


CLINICAL = {
    "observations": ("Observation", "observation",
                     ["observation_datetime", "value_as_number", "value_as_string",
                      "visit_occurrence_id", "observation_source_value", "unit_source_value"],
                     [("observation_type", "observation_type_concept_id"),
                      ("value_concept", "value_as_concept_id")]),
    "conditions": ("Condition", "condition_occurrence",
                   ["condition_start_datetime", "visit_occurrence_id", "condition_source_value"],
                   [("condition_type", "condition_type_concept_id"),
                    ("condition_status_type", "condition_status_concept_id")]),
    "procedures": ("Procedure", "procedure_occurrence",
                   ["procedure_datetime", "quantity", "visit_occurrence_id",
                    "procedure_source_value"],
                   [("procedure_type", "procedure_type_concept_id")]),
    "medications": ("Drug", "drug_exposure",
                    ["drug_exposure_start_datetime", "drug_exposure_end_datetime", "stop_reason",
                     "refills", "quantity", "days_supply", "sig", "dose_unit_source_value",
                     "visit_occurrence_id", "drug_source_value", "route_source_value"],
                    [("drug_type", "drug_type_concept_id"), ("route_concept", "route_concept_id")]),
    "measurements": ("Measurement", "measurement",
                     ["measurement_datetime", "value_as_number", "visit_occurrence_id",
                      "measurement_source_value"],
                     [("measurement_type", "measurement_type_concept_id"),
                      ("value_concept", "value_as_concept_id"), ("unit_concept", "unit_concept_id")]),
    "devices": ("Device", "device_exposure",
                ["device_exposure_start_datetime", "device_exposure_end_datetime",
                 "device_source_value", "visit_occurrence_id"],
                [("device_type", "device_type_concept_id")]),
}


def _clinical(name: str) -> str:
    domain, table, copied, named = CLINICAL[name]
    dom = next(d for d in DOMAINS if d.name == domain)
    match = (f"domain_id LIKE '%{domain}%'" if dom.decode_by_contains
             else f"domain_id = '{domain}'")
    rp = dom.result_prefix
    cols = ["t.person_id"] + [f"t.{c}" for c in copied]
    for alias, part in (("a", "concept"), ("b", "source")):
        cols += [f"{alias}.vocabulary_id AS {rp}_{part}_vocabulary",
                 f"{alias}.concept_code AS {rp}_{part}_code",
                 f"{alias}.concept_name AS {rp}_{part}_name"]
    joins = [f"LEFT JOIN dd a ON a.concept_id = t.{dom.concept_column}",
             f"LEFT JOIN dd b ON b.concept_id = t.{dom.source_concept_column}"]
    for i, (result, col) in enumerate(named):
        cols.append(f"n{i}.concept_name AS {result}")
        joins.append(f"LEFT JOIN nm n{i} ON n{i}.concept_id = t.{col}")
    return _with(BASE_CTES + [
        f"dd AS (SELECT concept_id, vocabulary_id, concept_code, concept_name FROM valid "
        f"WHERE {match} AND concept_id <> 0)",
        "nm AS (SELECT concept_id, concept_name FROM valid WHERE concept_id <> 0)"],
        f"SELECT {', '.join(cols)} FROM {table} t {' '.join(joins)}")


def _records(source: bool = False, where: str = "") -> str:
    parts = []
    for d in DOMAINS:
        col = d.source_concept_column if source else d.concept_column
        parts.append(f"SELECT '{d.name}' AS domain_id, {col} AS concept_id, person_id FROM {d.table}"
                     + (f" WHERE {where.format(c=col)}" if where else ""))
    return " UNION ALL ".join(parts)


CLOSURE_SQL = """edges AS (
  SELECT DISTINCT r.concept_id_1 AS child, r.concept_id_2 AS parent
  FROM concept_relationship r
  JOIN concept c1 ON c1.concept_id = r.concept_id_1
  JOIN concept c2 ON c2.concept_id = r.concept_id_2
  WHERE (r.invalid_reason IS NULL OR r.invalid_reason = '')
    AND r.relationship_id IN ('Is a', 'RxNorm - ATC')
    AND (c1.invalid_reason IS NULL OR c1.invalid_reason = '') AND c1.standard_concept IN ('S', 'C')
    AND (c2.invalid_reason IS NULL OR c2.invalid_reason = '') AND c2.standard_concept IN ('S', 'C')),
paths AS (SELECT parent AS anc, child AS des, 1 AS lvl FROM edges
  UNION SELECT e.parent, p.des, p.lvl + 1 FROM paths p JOIN edges e ON e.child = p.anc),
rebuilt AS (
  SELECT anc AS ancestor_concept_id, des AS descendant_concept_id,
         CAST(min(lvl) AS INTEGER) AS min_levels_of_separation,
         CAST(max(lvl) AS INTEGER) AS max_levels_of_separation
  FROM paths GROUP BY anc, des
  UNION ALL
  SELECT c, c, 0, 0 FROM (SELECT child AS c FROM edges UNION SELECT parent FROM edges) n)"""


_inc_pairs = S.INCLUDE
_expand_pairs = S.INCLUDE + S.DIRECT
_typed_pairs = S.TYPED + S.INCLUDE

VALID_CONCEPTS = ("SELECT concept_id, concept_name, domain_id, vocabulary_id, concept_class_id, "
                  f"concept_code FROM concept WHERE {VALID}")
CONCEPT_DICTIONARY_PROFILE = (
    "SELECT count(*) AS n_concepts, count(DISTINCT domain_id) AS n_domains, "
    "count(DISTINCT vocabulary_id) AS n_vocabularies, count(DISTINCT concept_class_id) "
    f"AS n_classes FROM concept WHERE {VALID}")
VOCABULARIES_PER_CLINICAL_DOMAIN = (f"SELECT DISTINCT domain_id, vocabulary_id FROM concept WHERE {VALID} "
                                    f"AND domain_id IN {SIX} ORDER BY domain_id, vocabulary_id")
TYPED_CRITERIA_MAPPED_TO_CONCEPTS = _q("SELECT * FROM t_mapped", ("t_", _typed_pairs))
TYPED_CRITERIA_MATCHING_NO_CONCEPT = _q(
    "SELECT vocabularies, codes FROM t_crit c WHERE NOT EXISTS (SELECT 1 FROM t_mapped m "
    "WHERE m.vocabularies = c.vocabularies AND m.codes = c.codes)", ("t_", _typed_pairs))
VALID_SYNONYMS_OF_CRITERIA = _q(
    "SELECT DISTINCT concept_id_1, concept_id_2, relationship_id FROM synrel "
    "WHERE concept_id_1 IN (SELECT concept_id FROM e_mapped)", ("e_", _expand_pairs))
_descendants = ("SELECT DISTINCT a.ancestor_concept_id, a.descendant_concept_id FROM "
                "concept_ancestor a WHERE a.ancestor_concept_id IN (SELECT seed FROM e_seeds_all) "
                "AND a.descendant_concept_id IN (SELECT concept_id FROM valid)")
VALID_DESCENDANTS_OF_SEEDS = _q(_descendants, ("e_", _expand_pairs))
DESCENDANTS_WITH_ATTRIBUTES = _q(
    f"SELECT d.descendant_concept_id, d.ancestor_concept_id, v.concept_name, v.domain_id, "
    f"v.vocabulary_id, v.concept_class_id, v.concept_code FROM ({_descendants}) d "
    f"JOIN valid v ON v.concept_id = d.descendant_concept_id", ("e_", _expand_pairs))
SEARCHABLE_STANDARD_CONCEPTS = _q(
    "SELECT DISTINCT vocabularies, codes, criterion_domain, domain_id, concept_id FROM e_search",
    ("e_", _expand_pairs))
RECORDED_CONCEPTS_PER_DOMAIN = _q("SELECT * FROM e_direct", ("e_", _expand_pairs))
CODES_IN_SEVERAL_VOCABULARIES = (
    f"SELECT concept_code, count(DISTINCT vocabulary_id) AS n_vocabularies, "
    f"list_sort(list(DISTINCT vocabulary_id)) AS vocabularies FROM concept WHERE {VALID} "
    f"GROUP BY concept_code HAVING count(DISTINCT vocabulary_id) >= 2")

PERSONS_WITH_ANY_MAPPED_CRITERION = _q(_side("i_", "mapped", "or"), ("i_", S.INCLUDE))
PERSONS_MEETING_EVERY_MAPPED_CRITERION = _q(_side("a_", "mapped", "and"), ("a_", S.INCLUDE_ALL))
PERSONS_WITH_ANY_RECORDED_CODE = _q(_side("d_", "direct", "or"), ("d_", S.DIRECT))
PERSONS_WITH_EVERY_RECORDED_CODE = _q(_side("d_", "direct", "and"), ("d_", S.DIRECT_ALL))
PERSONS_INCLUDED_NOT_EXCLUDED = _with(_cohort_ctes(), "SELECT person_id FROM cohort")
PERSONS_PER_HIT_CONCEPT = _q(
    f"SELECT domain_id, concept_id, count(DISTINCT person_id) AS pt_count FROM "
    f"({_hits('i_', 'mapped')}) h GROUP BY domain_id, concept_id", ("i_", _inc_pairs))
SEARCH_OUTCOME_COUNTS = _with(_cohort_ctes(), (
    "SELECT (SELECT count(*) FROM inc) AS included, (SELECT count(*) FROM exc) AS excluded, "
    "(SELECT count(*) FROM inc WHERE person_id IN (SELECT person_id FROM exc)) AS overlap, "
    "(SELECT count(*) FROM cohort) AS final"))
SEARCHED_CONCEPTS_WITH_PERSON_COUNTS = _q(
    f"SELECT v.concept_id, v.concept_name, v.domain_id, v.vocabulary_id, v.concept_class_id, "
    f"v.concept_code, c.pt_count FROM (SELECT DISTINCT concept_id FROM i_search) s "
    f"JOIN valid v ON v.concept_id = s.concept_id LEFT JOIN (SELECT concept_id, "
    f"count(DISTINCT person_id) AS pt_count FROM ({_hits('i_', 'mapped')}) h GROUP BY "
    f"concept_id) c ON c.concept_id = v.concept_id", ("i_", _inc_pairs))
PERSONS_AND_HITS_PER_DOMAIN = _q(
    f"SELECT d.domain_id, coalesce(h.n_persons, 0) AS n_persons, coalesce(h.n_records, 0) AS "
    f"n_records FROM (SELECT * FROM (VALUES {', '.join(f'({_lit(_d.name)})' for _d in DOMAINS)}) "
    f"t(domain_id)) d LEFT JOIN (SELECT domain_id, count(DISTINCT person_id) AS n_persons, "
    f"count(*) AS n_records FROM ({_hits('i_', 'mapped')}) x GROUP BY domain_id) h "
    f"ON h.domain_id = d.domain_id", ("i_", _inc_pairs))
_index = (f"SELECT person_id, min(start) AS index_datetime, count(*) AS n_hits FROM "
          f"({_hits('i_', 'mapped')}) h GROUP BY person_id")
FIRST_HIT_PER_PERSON = _q(_index, ("i_", _inc_pairs))
NEW_PERSONS_PER_YEAR = _q(
    f"SELECT CAST(year(index_datetime) AS INTEGER) AS year, count(*) AS n_persons FROM "
    f"({_index}) i WHERE index_datetime IS NOT NULL GROUP BY 1", ("i_", _inc_pairs))
_all_times = " UNION ALL ".join(
    ["SELECT person_id, greatest(visit_start_datetime, visit_end_datetime) AS l "
     "FROM visit_occurrence"]
    + [f"SELECT person_id, {_d.start_column} FROM {_d.table}" for _d in DOMAINS])
FOLLOW_UP_FROM_INDEX_TO_LAST_SEEN_OR_DEATH = _q(
    f"SELECT i.person_id, i.index_datetime, s.last_seen, dd.death_date, "
    f"coalesce(least(CAST(s.last_seen AS DATE), dd.death_date), CAST(s.last_seen AS DATE), "
    f"dd.death_date) AS follow_up_end, "
    f"CASE WHEN follow_up_end >= CAST(i.index_datetime AS DATE) THEN "
    f"CAST(follow_up_end - CAST(i.index_datetime AS DATE) AS INTEGER) END AS follow_up_days "
    f"FROM ({_index}) i "
    f"LEFT JOIN (SELECT person_id, max(l) AS last_seen FROM ({_all_times}) t GROUP BY person_id) s "
    f"ON s.person_id = i.person_id "
    f"LEFT JOIN (SELECT person_id, min(death_date) AS death_date FROM death GROUP BY person_id) dd "
    f"ON dd.person_id = i.person_id", ("i_", _inc_pairs))

_index_days = (f"SELECT person_id, CAST(index_datetime AS DATE) AS index_day FROM ({_index}) i "
               f"WHERE index_datetime IS NOT NULL")
_dated = " UNION ALL ".join(
    f"SELECT person_id, '{_d.name}' AS domain_id, {_d.concept_column} AS concept_id, "
    f"{_d.record_id} AS record_id, "
    + (f"coalesce(CAST({_d.start_column} AS DATE), {_d.date_fallback})" if _d.date_fallback
       else f"CAST({_d.start_column} AS DATE)")
    + f" AS record_date FROM {_d.table}" for _d in DOMAINS)
CONCEPTS_IN_THE_YEAR_BEFORE_INDEX = _q(
    f"SELECT r.person_id, r.domain_id, r.concept_id, count(DISTINCT r.record_id) AS n_records, "
    f"CAST(min(i.index_day - r.record_date) AS INTEGER) AS days_before "
    f"FROM ({_dated}) r JOIN ({_index_days}) i ON i.person_id = r.person_id "
    f"WHERE r.concept_id <> 0 AND r.record_date < i.index_day AND r.record_date >= i.index_day - 365 "
    f"GROUP BY ALL", ("i_", _inc_pairs))

_follow_up = (
    f"SELECT i.person_id, dd.death_date IS NOT NULL AS died, "
    f"coalesce(dd.death_date, CAST(s.last_seen AS DATE)) - i.index_day AS t "
    f"FROM ({_index_days}) i "
    f"LEFT JOIN (SELECT person_id, max(l) AS last_seen FROM ({_all_times}) t GROUP BY person_id) s "
    f"ON s.person_id = i.person_id "
    f"LEFT JOIN (SELECT person_id, min(death_date) AS death_date FROM death GROUP BY person_id) dd "
    f"ON dd.person_id = i.person_id")
SURVIVAL_FROM_INDEX_TO_DEATH = _with(
    BASE_CTES + _vocab_ctes("i_", _inc_pairs) + [f"f AS (SELECT * FROM ({_follow_up}) x WHERE t >= 0)"],
    "SELECT CAST(d.t AS INTEGER) AS day, d.n_at_risk, d.n_deaths, "
    "product(1 - d.n_deaths / d.n_at_risk) OVER (ORDER BY d.t) AS survival FROM ("
    "SELECT t, count(*) AS n_deaths, (SELECT count(*) FROM f g WHERE g.t >= f.t) AS n_at_risk "
    "FROM f WHERE died GROUP BY t) d")

# An era opens where no other exposure of the course started earlier and reaches to within the gap.
CONTINUOUS_TREATMENT_PER_INGREDIENT = """
WITH exposure AS (
  SELECT DISTINCT e.person_id, a.ancestor_concept_id AS drug_concept_id, e.drug_exposure_id AS id,
    CAST(e.drug_exposure_start_datetime AS DATE) AS first_day,
    CASE WHEN CAST(e.drug_exposure_end_datetime AS DATE) >= CAST(e.drug_exposure_start_datetime AS DATE)
           THEN CAST(e.drug_exposure_end_datetime AS DATE)
         WHEN e.days_supply > 0 THEN CAST(e.drug_exposure_start_datetime AS DATE) + e.days_supply
         ELSE CAST(e.drug_exposure_start_datetime AS DATE) END AS last_day
  FROM drug_exposure e
  JOIN concept_ancestor a ON a.descendant_concept_id = e.drug_concept_id
  JOIN concept c ON c.concept_id = a.ancestor_concept_id
  WHERE c.concept_class_id = 'Ingredient' AND c.standard_concept = 'S'
    AND (c.invalid_reason IS NULL OR c.invalid_reason = '')),
opening AS (
  SELECT DISTINCT person_id, drug_concept_id, first_day FROM exposure e WHERE NOT EXISTS (
    SELECT 1 FROM exposure p WHERE p.person_id = e.person_id AND p.drug_concept_id = e.drug_concept_id
      AND p.first_day < e.first_day AND p.last_day + 30 >= e.first_day))
SELECT e.person_id, e.drug_concept_id, o.first_day AS drug_era_start_date,
  max(e.last_day) AS drug_era_end_date, count(DISTINCT e.id) AS drug_exposure_count
FROM exposure e ASOF JOIN opening o
  ON o.person_id = e.person_id AND o.drug_concept_id = e.drug_concept_id AND o.first_day <= e.first_day
GROUP BY ALL
"""

_treatment_days = " UNION ALL ".join(
    f"SELECT e.person_id, {_lit(_name)} AS name, min(CAST(e.drug_exposure_start_datetime AS DATE)) AS d "
    f"FROM drug_exposure e JOIN ({_index_days}) i ON i.person_id = e.person_id "
    f"WHERE CAST(e.drug_exposure_start_datetime AS DATE) >= i.index_day AND e.drug_concept_id IN "
    f"(SELECT concept_id FROM t{_i}_search WHERE domain_id = 'Drug') GROUP BY e.person_id"
    for _i, _name in enumerate(S.TREATMENTS))
PERSONS_PER_ORDER_OF_TREATMENTS = _q(
    f"SELECT coalesce(p.path, '') AS path, count(*) AS n_persons FROM ({_index_days}) i LEFT JOIN ("
    f"SELECT person_id, string_agg(names, ' > ' ORDER BY d) AS path FROM ("
    f"SELECT person_id, d, string_agg(name, '+' ORDER BY name) AS names FROM ({_treatment_days}) t "
    f"GROUP BY person_id, d) s GROUP BY person_id) p ON p.person_id = i.person_id GROUP BY 1",
    ("i_", _inc_pairs), *[(f"t{_i}_", _pairs) for _i, _pairs in enumerate(S.TREATMENTS.values())])


_event_days = " UNION ALL ".join(
    f"SELECT DISTINCT '{_side_name}' AS side, person_id, CAST(start AS DATE) AS d FROM "
    f"({_hits(_p, 'mapped')}) h WHERE start IS NOT NULL" for _p, _side_name in (("a_", "first"), ("b_", "second")))
PERSONS_WITH_ONE_EVENT_AFTER_ANOTHER = _with(
    BASE_CTES + _vocab_ctes("a_", S.EARLIER) + _vocab_ctes("b_", S.LATER) + [
        f"days AS ({_event_days})",
        "pairs AS (SELECT a.person_id, a.d AS first_date, b.d AS second_date FROM days a JOIN days b "
        "ON b.person_id = a.person_id AND b.d - a.d BETWEEN 1 AND 365 WHERE a.side = 'first' AND b.side = 'second')"],
    "SELECT person_id, first_date, min(second_date) AS second_date, (SELECT count(*) FROM pairs q "
    "WHERE q.person_id = p.person_id) AS n_pairs FROM pairs p WHERE first_date = (SELECT min(first_date) "
    "FROM pairs q WHERE q.person_id = p.person_id) GROUP BY person_id, first_date")

# Days in hospital are listed one by one; a stay is a run of visits between days that no earlier visit reaches.
HOSPITAL_STAYS_AND_RETURNS = """
WITH visit AS (
  SELECT DISTINCT person_id, visit_occurrence_id AS id, CAST(visit_start_datetime AS DATE) AS a,
    greatest(CAST(visit_start_datetime AS DATE), coalesce(CAST(visit_end_datetime AS DATE),
             CAST(visit_start_datetime AS DATE))) AS b
  FROM visit_occurrence WHERE person_id IS NOT NULL AND visit_start_datetime IS NOT NULL AND visit_concept_id IN (
    SELECT concept_id FROM concept WHERE domain_id = 'Visit' AND concept_name = 'Inpatient Visit'
      AND (invalid_reason IS NULL OR invalid_reason = ''))),
opening AS (
  SELECT DISTINCT person_id, a AS first_day FROM visit v WHERE NOT EXISTS (
    SELECT 1 FROM visit w WHERE w.person_id = v.person_id AND w.a < v.a AND w.b >= v.a)),
stay AS (
  SELECT v.person_id, o.first_day, max(v.b) AS last_day, count(DISTINCT v.id) AS n
  FROM visit v ASOF JOIN opening o ON o.person_id = v.person_id AND o.first_day <= v.a GROUP BY ALL)
SELECT s.person_id, s.first_day AS admission_date, s.last_day AS discharge_date, s.n AS n_visits,
  (SELECT min(t.first_day) FROM stay t WHERE t.person_id = s.person_id AND t.first_day > s.first_day) AS next_admission_date,
  CASE WHEN EXISTS (SELECT 1 FROM death d WHERE d.person_id = s.person_id AND d.death_date <= s.last_day) THEN NULL
       ELSE EXISTS (SELECT 1 FROM stay t WHERE t.person_id = s.person_id AND t.first_day > s.first_day
                    AND t.first_day <= s.last_day + 30) END AS readmitted
FROM stay s
"""

# Every day at risk is a row.
_seen = " UNION ALL ".join(
    ["SELECT person_id, visit_start_datetime AS t FROM visit_occurrence",
     "SELECT person_id, visit_end_datetime FROM visit_occurrence"]
    + [f"SELECT person_id, {_d.start_column} FROM {_d.table}" for _d in DOMAINS])
NEW_CASES_PER_PERSON_YEARS = _with(
    BASE_CTES + _vocab_ctes("i_", _inc_pairs) + [
        f"c AS (SELECT person_id, CAST(index_datetime AS DATE) AS d FROM ({_index}) i)",
        f"s AS (SELECT person_id, CAST(min(t) AS DATE) AS a, CAST(max(t) AS DATE) AS b FROM ({_seen}) u GROUP BY 1)",
        "x AS (SELECT person_id, min(death_date) AS d FROM death GROUP BY 1)",
        "risk AS (SELECT DISTINCT p.person_id, p.gender_concept_id AS g, p.year_of_birth AS y, c.d AS case_day, "
        "CAST(s.a + 365 AS DATE) AS a, least(s.b, coalesce(x.d, s.b), coalesce(c.d, s.b)) AS b FROM person p "
        "JOIN s ON s.person_id = p.person_id LEFT JOIN x ON x.person_id = p.person_id "
        "LEFT JOIN c ON c.person_id = p.person_id WHERE c.person_id IS NULL OR c.d IS NOT NULL)",
        "day AS (SELECT person_id, g, y, case_day, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), "
        "CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM risk WHERE a <= b)"],
    "SELECT CAST(year(d) AS INTEGER) AS year, g AS gender_concept_id, "
    "CAST(floor((year(d) - y) / 10.0) * 10 AS INTEGER) AS age_group, count(DISTINCT person_id) AS n_persons, "
    "count(*) AS person_days, count(*) FILTER (WHERE d = case_day) AS n_cases, "
    "365250.0 * count(*) FILTER (WHERE d = case_day) / count(*) AS rate FROM day GROUP BY 1, 2, 3")

CONDITIONS_BEGINNING_AROUND_DRUGS = """
WITH drug AS (
  SELECT e.person_id, a.ancestor_concept_id AS i, min(CAST(e.drug_exposure_start_datetime AS DATE)) AS d
  FROM drug_exposure e
  JOIN concept_ancestor a ON a.descendant_concept_id = e.drug_concept_id
  JOIN concept c ON c.concept_id = a.ancestor_concept_id
  WHERE c.concept_class_id = 'Ingredient' AND c.standard_concept = 'S'
    AND (c.invalid_reason IS NULL OR c.invalid_reason = '') GROUP BY 1, 2),
onset AS (
  SELECT person_id, condition_concept_id AS k, min(CAST(condition_start_datetime AS DATE)) AS d
  FROM condition_occurrence WHERE condition_concept_id <> 0 GROUP BY 1, 2)
SELECT i AS ingredient_concept_id, k AS condition_concept_id, count(*) FILTER (WHERE o.d > g.d) AS n_after,
  count(*) FILTER (WHERE o.d < g.d) AS n_before, n_after / nullif(n_before, 0) AS ratio
FROM drug g JOIN onset o ON o.person_id = g.person_id WHERE abs(o.d - g.d) BETWEEN 1 AND 365 GROUP BY 1, 2
"""

_bare = "nullif(upper(trim(replace({}, '.', ''), ' \t\n\r' || chr(11) || chr(12))), '')"
_texts = " UNION ALL ".join(
    f"SELECT '{_d.name}' AS domain_id, {_d.source_value_column} AS source_value FROM {_d.table} "
    f"WHERE coalesce({_d.source_concept_column}, 0) = 0 AND {_d.source_value_column} IS NOT NULL" for _d in DOMAINS)
CONCEPTS_BEHIND_RECORDED_TEXTS = _with(BASE_CTES + [
    f"t AS (SELECT domain_id, source_value, count(*) AS n_records FROM ({_texts}) u GROUP BY 1, 2)",
    "f AS (SELECT t.domain_id, t.source_value, t.n_records, count(DISTINCT v.concept_id) AS n_candidates, "
    "CASE WHEN count(DISTINCT v.concept_id) = 1 THEN min(v.concept_id) END AS source_concept_id FROM t LEFT JOIN valid v "
    f"ON v.standard_concept IS NULL AND v.domain_id = t.domain_id AND {_bare.format('v.concept_code')} = "
    f"{_bare.format('t.source_value')} GROUP BY 1, 2, 3)"],
    "SELECT f.*, (SELECT CASE WHEN count(DISTINCT v.concept_id) = 1 THEN min(v.concept_id) END FROM concept_relationship r "
    "JOIN valid v ON v.concept_id = r.concept_id_2 WHERE r.concept_id_1 = f.source_concept_id AND "
    "r.relationship_id = 'Maps to' AND (r.invalid_reason IS NULL OR r.invalid_reason = '') "
    "AND v.standard_concept = 'S') AS concept_id FROM f")


def _removed_rows(table: str) -> str:
    """One row for a checked table: its copies, orphans, conflicts and clean rows."""
    key = TABLE_KEYS[table][0]
    clean = "count(*)" if key == "person_id" else f"count(DISTINCT {key})"
    known = "person_id IN (SELECT person_id FROM person)"
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_in, "
            f"(SELECT count(*) FROM {table}) - count(*) AS n_copies, "
            f"count(*) FILTER (NOT {known}) AS n_orphans, "
            f"count(*) FILTER ({known}) - {clean} FILTER ({known}) AS n_conflicts, "
            f"{clean} FILTER ({known}) AS n_clean FROM (SELECT DISTINCT * FROM {table}) d")


ROWS_REMOVED_PER_TABLE = " UNION ALL ".join(
    _removed_rows(_t) for _t in ["death", "visit_occurrence"] + [_d.table for _d in DOMAINS])

_concept_pairs = _records(where="{c} IS NOT NULL AND {c} <> 0")
COHORT_CONCEPTS_AGAINST_POPULATION = _with(_cohort_ctes() + [
        "known AS (SELECT person_id FROM cohort WHERE person_id IN (SELECT person_id FROM person))"], (
    f"SELECT domain_id, concept_id, n_cohort_persons, n_persons, "
    f"n_cohort_persons / (SELECT count(DISTINCT person_id) FROM known) AS cohort_proportion, "
    f"n_persons / (SELECT count(DISTINCT person_id) FROM person) AS population_proportion, "
    f"(n_cohort_persons / (SELECT count(DISTINCT person_id) FROM known)) / "
    f"(n_persons / (SELECT count(DISTINCT person_id) FROM person)) AS enrichment "
    f"FROM (SELECT domain_id, concept_id, count(DISTINCT CASE WHEN person_id IN "
    f"(SELECT person_id FROM known) THEN person_id END) AS n_cohort_persons, "
    f"count(DISTINCT person_id) AS n_persons FROM ({_concept_pairs}) r "
    f"WHERE person_id IN (SELECT person_id FROM person) "
    f"GROUP BY domain_id, concept_id) c WHERE n_cohort_persons > 0"))

_names = sorted(S.OVERLAP)
_ov_ctes = list(BASE_CTES)
_members = []
for _i, _name in enumerate(_names):
    _ov_ctes += _vocab_ctes(f"o{_i}_", S.OVERLAP[_name])
    _members.append(f"SELECT {_lit(_name)} AS name, person_id FROM ({_side(f'o{_i}_', 'mapped', 'or')}) s{_i}")
_ov_ctes.append("members AS (" + " UNION ALL ".join(_members) + ")")
_ov_ctes.append("names AS (SELECT * FROM (VALUES " + ", ".join(f"({_lit(n)})" for n in _names)
               + ") t(name))")
PAIRWISE_COHORT_OVERLAP = _with(_ov_ctes, (
    "SELECT a.name AS name_a, b.name AS name_b, "
    "(SELECT count(*) FROM members m WHERE m.name = a.name) AS n_a, "
    "(SELECT count(*) FROM members m WHERE m.name = b.name) AS n_b, "
    "(SELECT count(*) FROM members m1 JOIN members m2 ON m1.person_id = m2.person_id "
    "WHERE m1.name = a.name AND m2.name = b.name) AS n_both "
    "FROM names a JOIN names b ON a.name < b.name"))
_per_domain = " UNION ALL ".join(
    [f"SELECT person_id, '{_d.name}' AS domain_id FROM {_d.table}" for _d in DOMAINS]
    + ["SELECT person_id, 'Visit' AS domain_id FROM visit_occurrence"])
COHORT_ROWS_PER_PERSON_AND_DOMAIN = _with(_cohort_ctes(), (
    f"SELECT person_id, domain_id, count(*) AS n_records FROM ({_per_domain}) r "
    f"WHERE person_id IN (SELECT person_id FROM cohort) GROUP BY person_id, domain_id"))
COHORT_AGE_SUMMARY = _with(_cohort_ctes(), _summary(_demographics("cohort")))
_cte, _body = _breakdown(_demographics("cohort"))
COHORT_DEMOGRAPHIC_PROPORTIONS = _with(_cohort_ctes() + [_cte], _body)

PERSON_DEMOGRAPHICS = _with(BASE_CTES, _demographics(None))
AGE_SUMMARY = _with(BASE_CTES, _summary(_demographics(None)))
_cte, _body = _breakdown(_demographics(None))
DEMOGRAPHIC_PROPORTIONS = _with(BASE_CTES + [_cte], _body)
DECODED_VISITS = _with(BASE_CTES, (
    "SELECT t.person_id, t.visit_occurrence_id, t.visit_start_datetime, t.visit_end_datetime, "
    "t.visit_source_value, a.concept_name AS visit_concept, b.concept_name AS "
    "visit_source_concept, c.concept_name AS admitting_concept, d.concept_name AS "
    "discharge_concept FROM visit_occurrence t "
    "LEFT JOIN valid a ON a.concept_id = t.visit_concept_id "
    "LEFT JOIN valid b ON b.concept_id = t.visit_source_concept_id "
    "LEFT JOIN valid c ON c.concept_id = t.admitting_source_concept_id "
    "LEFT JOIN valid d ON d.concept_id = t.discharge_to_concept_id"))
DECODED_OBSERVATIONS = _clinical("observations")
DECODED_CONDITIONS = _clinical("conditions")
DECODED_PROCEDURES = _clinical("procedures")
DECODED_DRUG_EXPOSURES = _clinical("medications")
DECODED_MEASUREMENTS = _clinical("measurements")
DECODED_DEVICES = _clinical("devices")
EARLIEST_DEATH_PER_PERSON = ("SELECT person_id, min(death_date) AS death_date, count(*) AS n_rows, "
                             "count(DISTINCT death_date) AS n_dates, count(DISTINCT death_date) > 1 "
                             "AS conflicting FROM death GROUP BY person_id")
_y = S.AS_OF_YEAR
IMPLAUSIBLE_BIRTH_REASONS = " UNION ".join([
    "SELECT person_id, 'too_old' AS reason FROM person WHERE year_of_birth < 1900",
    f"SELECT person_id, 'future' FROM person WHERE year_of_birth > {_y}",
    "SELECT person_id, 'year_mismatch' FROM person WHERE birth_datetime IS NOT NULL "
    "AND year(birth_datetime) <> year_of_birth",
    "SELECT person_id, 'month_mismatch' FROM person WHERE birth_datetime IS NOT NULL "
    "AND month_of_birth IS NOT NULL AND month(birth_datetime) <> month_of_birth"])

RECORDS_AND_PERSONS_PER_CONCEPT = (
    f"SELECT domain_id, concept_id, count(*) AS n_records, count(DISTINCT person_id) AS "
    f"n_persons FROM ({_records(where='{c} IS NOT NULL')}) r GROUP BY domain_id, concept_id")
RECORDS_AND_PERSONS_PER_SOURCE_CONCEPT = (
    f"SELECT domain_id, concept_id AS source_concept_id, count(*) AS n_records, "
    f"count(DISTINCT person_id) AS n_persons FROM ({_records(True, '{c} IS NOT NULL')}) r "
    f"GROUP BY domain_id, concept_id")
PERSONS_AND_RECORDS_PER_ANCESTOR = (
    f"SELECT a.ancestor_concept_id, count(DISTINCT r.person_id) AS n_persons, count(*) AS "
    f"n_records FROM ({_records()}) r JOIN (SELECT DISTINCT ancestor_concept_id, "
    f"descendant_concept_id FROM concept_ancestor) a ON a.descendant_concept_id = r.concept_id "
    f"GROUP BY a.ancestor_concept_id")
TOP_TEN_CONCEPTS_PER_DOMAIN = (
    f"SELECT domain_id, CAST(rank AS INTEGER) AS rank, concept_id, concept_name, n_persons FROM "
    f"(SELECT c.domain_id, c.concept_id, c.n_persons, k.concept_name, row_number() OVER "
    f"(PARTITION BY c.domain_id ORDER BY c.n_persons DESC, c.concept_id) AS rank FROM "
    f"(SELECT domain_id, concept_id, count(DISTINCT person_id) AS n_persons FROM "
    f"({_records(where='{c} IS NOT NULL AND {c} <> 0')}) r GROUP BY domain_id, concept_id) c "
    f"LEFT JOIN concept k ON k.concept_id = c.concept_id) t WHERE rank <= 10")
_times = " UNION ALL ".join(
    ["SELECT person_id, least(visit_start_datetime, visit_end_datetime) AS f, "
     "greatest(visit_start_datetime, visit_end_datetime) AS l FROM visit_occurrence"]
    + [f"SELECT person_id, {_d.start_column}, {_d.start_column} FROM {_d.table}" for _d in DOMAINS])
FIRST_AND_LAST_SEEN_PER_PERSON = (
    f"SELECT p.person_id, s.first_seen, s.last_seen, coalesce(s.n_rows, 0) AS n_rows FROM "
    f"person p LEFT JOIN (SELECT person_id, min(f) AS first_seen, max(l) AS last_seen, "
    f"count(*) AS n_rows FROM ({_times}) t GROUP BY person_id) s ON s.person_id = p.person_id")
VISITS_PER_TYPE_AND_YEAR = (
    "SELECT visit_concept_id, CAST(year(visit_start_datetime) AS INTEGER) AS year, "
    "count(*) AS n_visits, count(DISTINCT person_id) AS n_persons, "
    "avg(CASE WHEN visit_end_datetime IS NOT NULL AND visit_end_datetime >= visit_start_datetime "
    "THEN (epoch_us(visit_end_datetime) - epoch_us(visit_start_datetime)) / 86400000000.0 END) "
    "AS mean_stay_days FROM visit_occurrence GROUP BY 1, 2")
LAB_VALUE_DISTRIBUTION = (
    "SELECT measurement_concept_id, unit_concept_id, count(*) AS n_rows, "
    "count(value_as_number) AS n_values, min(value_as_number) AS min_value, "
    "max(value_as_number) AS max_value, avg(value_as_number) AS mean_value, "
    "median(value_as_number) AS median_value FROM measurement GROUP BY 1, 2")
PERSONS_PER_DRUG_CLASS = (
    f"SELECT c.concept_id, c.concept_code, count(DISTINCT d.person_id) AS n_persons, "
    f"count(*) AS n_exposures FROM drug_exposure d JOIN (SELECT DISTINCT ancestor_concept_id, "
    f"descendant_concept_id FROM concept_ancestor) a ON a.descendant_concept_id = "
    f"d.drug_concept_id JOIN concept c ON c.concept_id = a.ancestor_concept_id "
    f"WHERE c.vocabulary_id = 'ATC' AND (c.invalid_reason IS NULL OR c.invalid_reason = '') "
    f"GROUP BY c.concept_id, c.concept_code")
STANDARD_MAPPING_COVERAGE = (
    f"SELECT c.vocabulary_id, count(*) AS n_codes, count(m.concept_id_1) AS n_mapped, "
    f"count(CASE WHEN m.n >= 2 THEN 1 END) AS n_multi FROM concept c LEFT JOIN "
    f"(SELECT r.concept_id_1, count(DISTINCT r.concept_id_2) AS n FROM concept_relationship r "
    f"JOIN concept t ON t.concept_id = r.concept_id_2 WHERE r.relationship_id = 'Maps to' AND "
    f"(r.invalid_reason IS NULL OR r.invalid_reason = '') AND (t.invalid_reason IS NULL OR "
    f"t.invalid_reason = '') AND t.standard_concept = 'S' GROUP BY r.concept_id_1) m "
    f"ON m.concept_id_1 = c.concept_id WHERE (c.invalid_reason IS NULL OR c.invalid_reason = '') "
    f"AND c.standard_concept IS NULL GROUP BY c.vocabulary_id")
RELATIONSHIP_VALIDITY_COUNTS = (
    "SELECT relationship_id, count(*) FILTER (WHERE invalid_reason IS NULL) AS n_null, "
    "count(*) FILTER (WHERE invalid_reason = '') AS n_empty, count(*) FILTER (WHERE "
    "invalid_reason <> '') AS n_invalid FROM concept_relationship GROUP BY relationship_id")
DEPTH_PER_CONCEPT = (
    "SELECT descendant_concept_id AS concept_id, CAST(max(max_levels_of_separation) AS INTEGER) "
    "AS depth, count(DISTINCT CASE WHEN ancestor_concept_id <> descendant_concept_id THEN "
    "ancestor_concept_id END) AS n_ancestors FROM concept_ancestor GROUP BY 1")
REBUILT_ANCESTOR_CLOSURE = "WITH RECURSIVE " + CLOSURE_SQL + "\nSELECT * FROM rebuilt"
CLOSURE_DIFFERENCES = "WITH RECURSIVE " + CLOSURE_SQL + """,
stored AS (SELECT ancestor_concept_id, descendant_concept_id, min(min_levels_of_separation) AS smin,
           max(max_levels_of_separation) AS smax FROM concept_ancestor GROUP BY 1, 2)
SELECT coalesce(s.ancestor_concept_id, r.ancestor_concept_id) AS ancestor_concept_id,
       coalesce(s.descendant_concept_id, r.descendant_concept_id) AS descendant_concept_id,
       CASE WHEN s.ancestor_concept_id IS NULL THEN 'missing'
            WHEN r.ancestor_concept_id IS NULL THEN 'extra' ELSE 'levels' END AS status,
       CAST(s.smin AS INTEGER) AS stored_min, CAST(s.smax AS INTEGER) AS stored_max,
       r.min_levels_of_separation AS rebuilt_min, r.max_levels_of_separation AS rebuilt_max
FROM stored s FULL OUTER JOIN rebuilt r ON s.ancestor_concept_id = r.ancestor_concept_id
  AND s.descendant_concept_id = r.descendant_concept_id
WHERE s.ancestor_concept_id IS NULL OR r.ancestor_concept_id IS NULL
   OR s.smin IS DISTINCT FROM r.min_levels_of_separation
   OR s.smax IS DISTINCT FROM r.max_levels_of_separation"""

ROWS_PER_REQUIRED_TABLE = " UNION ALL ".join(
    f"SELECT '{_t}' AS table_name, true AS present, count(*) AS n_rows, count(*) > 0 AS has_rows "
    f"FROM {_t}" for _t in REQUIRED_TABLES)
_vparts = []
for _t in REQUIRED_TABLES:
    _keys = TABLE_KEYS[_t]
    _cols = ", ".join(c for c, _ in TABLE_COLUMNS[_t])
    _nn = " AND ".join(f"{k} IS NOT NULL" for k in _keys)
    _vparts.append(
        f"SELECT '{_t}' AS table_name, (SELECT count(*) FROM {_t}) AS n_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(_keys)} FROM {_t} WHERE {_nn}) k) "
        f"AS n_distinct_key, (SELECT count(*) FROM {_t}) - (SELECT count(*) FROM "
        f"(SELECT DISTINCT {_cols} FROM {_t}) d) AS n_repeated_rows")
KEY_AND_REPEAT_COUNTS = " UNION ALL ".join(_vparts)
ROWS_WITHOUT_PERSON = " UNION ALL ".join(
    f"SELECT '{_t}' AS table_name, count(*) AS n_orphan_rows, count(DISTINCT person_id) AS "
    f"n_orphan_persons FROM {_t} WHERE person_id NOT IN (SELECT person_id FROM person)"
    for _t in ["death", "visit_occurrence"] + [_d.table for _d in DOMAINS])
_rparts = []
for _d in DOMAINS:
    _date = (f"coalesce(CAST({_d.start_column} AS DATE), {_d.date_fallback})" if _d.date_fallback
            else f"CAST({_d.start_column} AS DATE)")
    _rparts.append(f"SELECT '{_d.table}' AS table_name, {_d.record_id} AS record_id, {_date} AS "
                  f"record_date, person_id FROM {_d.table}")
RECORDS_DATED_AFTER_DEATH = (
    f"SELECT DISTINCT r.table_name, r.record_id, r.record_date, r.person_id, x.death_date FROM "
    f"({' UNION ALL '.join(_rparts)}) r JOIN (SELECT person_id, min(death_date) AS death_date "
    f"FROM death GROUP BY 1) x ON x.person_id = r.person_id WHERE r.record_date > x.death_date")
VISITS_ENDING_BEFORE_START = (
    "SELECT DISTINCT visit_occurrence_id, visit_start_datetime, visit_end_datetime, person_id, "
    "(epoch_us(visit_start_datetime) - epoch_us(visit_end_datetime)) / 3600000000.0 AS "
    "gap_hours FROM visit_occurrence WHERE visit_end_datetime IS NOT NULL AND "
    "visit_end_datetime < visit_start_datetime")
_dparts = []
for _table, _id_col in [(_d.table, _d.record_id) for _d in DOMAINS] + [
        ("visit_occurrence", "visit_occurrence_id")]:
    _cols = ", ".join(c for c, _ in TABLE_COLUMNS[_table])
    _dparts.append(
        f"SELECT '{_table}' AS table_name, {_id_col} AS record_id, count(*) AS n_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {_cols} FROM {_table} x WHERE x.{_id_col} = "
        f"t.{_id_col}) v) AS n_versions FROM {_table} t GROUP BY {_id_col} HAVING count(*) >= 2")
REPEATED_RECORD_IDS = " UNION ALL ".join(_dparts)
_uparts = " UNION ALL ".join(
    f"SELECT '{_d.name}' AS domain_id, {_d.source_value_column} AS source_value, person_id FROM "
    f"{_d.table} WHERE {_d.concept_column} IS NULL OR {_d.concept_column} = 0" for _d in DOMAINS)
UNMAPPED_SOURCE_VALUES = (
    f"SELECT domain_id, source_value, count(*) AS n_records, count(DISTINCT person_id) AS "
    f"n_persons FROM ({_uparts}) u GROUP BY domain_id, source_value")
_nz = _records(where="{c} IS NOT NULL AND {c} <> 0")
RECORDS_WITH_INVALID_CONCEPT = (
    f"SELECT r.domain_id, r.concept_id, CASE WHEN c.concept_id IS NULL THEN 'absent' ELSE "
    f"'deprecated' END AS reason, count(*) AS n_records, count(DISTINCT r.person_id) AS "
    f"n_persons FROM ({_nz}) r LEFT JOIN concept c ON c.concept_id = r.concept_id WHERE "
    f"c.concept_id IS NULL OR NOT (c.invalid_reason IS NULL OR c.invalid_reason = '') "
    f"GROUP BY 1, 2, 3")
RECORDS_OUTSIDE_CONCEPT_DOMAIN = (
    f"SELECT r.domain_id AS table_domain, c.domain_id AS concept_domain, count(*) AS n_records, "
    f"count(DISTINCT r.person_id) AS n_persons FROM ({_nz}) r JOIN concept c ON c.concept_id = "
    f"r.concept_id WHERE (c.invalid_reason IS NULL OR c.invalid_reason = '') AND "
    f"position(r.domain_id IN c.domain_id) = 0 GROUP BY 1, 2")
DANGLING_VISIT_REFERENCE_COUNTS = " UNION ALL ".join(
    f"SELECT '{_d.table}' AS table_name, "
    f"count(*) FILTER (WHERE t.visit_occurrence_id IS NOT NULL AND t.visit_occurrence_id NOT IN "
    f"(SELECT visit_occurrence_id FROM visit_occurrence)) AS n_missing, "
    f"count(*) FILTER (WHERE t.visit_occurrence_id IN (SELECT visit_occurrence_id FROM "
    f"visit_occurrence) AND NOT EXISTS (SELECT 1 FROM visit_occurrence v WHERE "
    f"v.visit_occurrence_id = t.visit_occurrence_id AND v.person_id = t.person_id)) AS "
    f"n_other_person, count(*) FILTER (WHERE t.visit_occurrence_id IS NULL) AS n_null_visit "
    f"FROM {_d.table} t" for _d in DOMAINS)

# Streams, over all rows once every file has arrived, equal these batch results.
RECORDS_AND_PERSONS_PER_LAB = (
    "SELECT measurement_concept_id, count(*) AS n_records, count(DISTINCT person_id) AS "
    "n_persons FROM measurement WHERE measurement_concept_id IS NOT NULL GROUP BY 1")
FIRST_START_PER_PERSON_AND_CONDITION = (
    "SELECT person_id, condition_concept_id, min(condition_start_datetime) AS first_start, "
    "count(*) AS n_records FROM condition_occurrence WHERE condition_concept_id IS NOT NULL "
    "AND condition_start_datetime IS NOT NULL GROUP BY 1, 2")
_extract_ctes = _cohort_ctes()
_counts = [f"SELECT 'demographics' AS dataset, (SELECT count(*) FROM person WHERE person_id IN "
           f"(SELECT person_id FROM cohort)) AS n_rows",
           "SELECT 'encounters', (SELECT count(*) FROM visit_occurrence WHERE person_id IN "
           "(SELECT person_id FROM cohort))"]
for _name, (_, _table, _, _) in CLINICAL.items():
    _counts.append(f"SELECT '{_name}', (SELECT count(*) FROM {_table} WHERE person_id IN "
                  f"(SELECT person_id FROM cohort))")
COHORT_ROWS_PER_DATASET = _with(_extract_ctes, " UNION ALL ".join(_counts))


def _pairs_on(name: str, day: object) -> str:
    """CTEs of the ancestor pairs of the links in force on a day."""
    return f"""{name}_links AS (SELECT DISTINCT concept_id_1 AS child, concept_id_2 AS parent FROM concept_relationship
    WHERE relationship_id IN ('Is a', 'RxNorm - ATC') AND DATE '{day}' BETWEEN valid_start_date AND valid_end_date),
{name}_paths AS (SELECT parent AS a, child AS d, 1 AS n FROM {name}_links
  UNION SELECT l.parent, p.d, p.n + 1 FROM {name}_paths p JOIN {name}_links l ON l.child = p.a),
{name} AS (SELECT a, d, CAST(min(n) AS INTEGER) AS least, CAST(max(n) AS INTEGER) AS most FROM {name}_paths GROUP BY a, d)"""


ANCESTOR_PAIRS_CHANGED_BETWEEN_RELEASES = f"""WITH RECURSIVE {_pairs_on('old', S.OLD_RELEASE)},
{_pairs_on('new', S.NEW_RELEASE)}
SELECT coalesce(n.a, o.a) AS ancestor_concept_id, coalesce(n.d, o.d) AS descendant_concept_id,
  CASE WHEN o.a IS NULL THEN 'added' WHEN n.a IS NULL THEN 'removed' ELSE 'levels' END AS change, n.least, n.most
FROM old o FULL JOIN new n ON n.a = o.a AND n.d = o.d
WHERE o.a IS NULL OR n.a IS NULL OR o.least <> n.least OR o.most <> n.most"""

_library_ctes, _library = list(BASE_CTES), []
for _n, _d in enumerate(S.LIBRARY):
    _sides = []
    for _p, _c in ((f"i{_n}_", _d.include), (f"x{_n}_", _d.exclude)):
        if _c is not None:
            _library_ctes += _vocab_ctes(_p, _c.pairs)
            _sides.append(f"({_side(_p, _c.strategy, _c.rule)})")
    _library.append(f"SELECT {_lit(_d.name)} AS cohort_name, person_id FROM ({' EXCEPT '.join(_sides)}) s")
PERSONS_PER_COHORT_OF_A_LIBRARY = _with(_library_ctes, " UNION ALL ".join(_library))

_events = [f"SELECT person_id, coalesce(CAST({d.start_column} AS DATE), {d.date_fallback or 'NULL'}) AS event_date, "
           f"'{d.name}' AS domain_id, {d.record_id} AS record_id, {d.concept_column} AS concept_id FROM {d.table}"
           for d in DOMAINS]
EVENTS_OF_EACH_PERSON_IN_ORDER = f"""
WITH events AS (
  {" UNION ".join(_events)}
  UNION SELECT person_id, CAST(visit_start_datetime AS DATE), 'Visit', visit_occurrence_id, visit_concept_id
  FROM visit_occurrence
  UNION SELECT person_id, min(death_date), 'Death', NULL, NULL FROM death GROUP BY person_id)
SELECT e.person_id, CAST(row_number() OVER (PARTITION BY e.person_id ORDER BY event_date NULLS FIRST, e.domain_id,
    e.record_id NULLS FIRST, e.concept_id NULLS FIRST) AS INTEGER) AS position,
  event_date, e.domain_id, record_id, e.concept_id, c.concept_name
FROM events e LEFT JOIN concept c ON c.concept_id = e.concept_id AND e.concept_id <> 0
  AND (c.invalid_reason IS NULL OR c.invalid_reason = '')"""


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    return {
        "ontology": VALID_CONCEPTS,
        "ontology_summary": CONCEPT_DICTIONARY_PROFILE,
        "data_types": VOCABULARIES_PER_CLINICAL_DOMAIN,
        "map_criteria": TYPED_CRITERIA_MAPPED_TO_CONCEPTS,
        "unmapped_criteria": TYPED_CRITERIA_MATCHING_NO_CONCEPT,
        "expand_synonyms": VALID_SYNONYMS_OF_CRITERIA,
        "expand_descendants": VALID_DESCENDANTS_OF_SEEDS,
        "explore_concepts": DESCENDANTS_WITH_ATTRIBUTES,
        "search_concepts_mapped": SEARCHABLE_STANDARD_CONCEPTS,
        "search_concepts_direct": RECORDED_CONCEPTS_PER_DOMAIN,
        "code_collisions": CODES_IN_SEVERAL_VOCABULARIES,
        "find_patients_or": PERSONS_WITH_ANY_MAPPED_CRITERION,
        "find_patients_and": PERSONS_MEETING_EVERY_MAPPED_CRITERION,
        "find_patients_direct": PERSONS_WITH_ANY_RECORDED_CODE,
        "find_patients_direct_and": PERSONS_WITH_EVERY_RECORDED_CODE,
        "find_patients_exclude": PERSONS_INCLUDED_NOT_EXCLUDED,
        "concept_counts": PERSONS_PER_HIT_CONCEPT,
        "search_outcome": SEARCH_OUTCOME_COUNTS,
        "mapped_concepts_with_counts": SEARCHED_CONCEPTS_WITH_PERSON_COUNTS,
        "cohort_size_by_domain": PERSONS_AND_HITS_PER_DOMAIN,
        "cohort_index_date": FIRST_HIT_PER_PERSON,
        "cohort_incidence_by_year": NEW_PERSONS_PER_YEAR,
        "cohort_follow_up": FOLLOW_UP_FROM_INDEX_TO_LAST_SEEN_OR_DEATH,
        "cohort_baseline_features": CONCEPTS_IN_THE_YEAR_BEFORE_INDEX,
        "cohort_survival": SURVIVAL_FROM_INDEX_TO_DEATH,
        "drug_eras": CONTINUOUS_TREATMENT_PER_INGREDIENT,
        "treatment_pathways": PERSONS_PER_ORDER_OF_TREATMENTS,
        "clean_cdm": ROWS_REMOVED_PER_TABLE,
        "cohort_characterization": COHORT_CONCEPTS_AGAINST_POPULATION,
        "cohort_overlap": PAIRWISE_COHORT_OVERLAP,
        "cohort_records_per_domain": COHORT_ROWS_PER_PERSON_AND_DOMAIN,
        "cohort_demographics_summary": COHORT_AGE_SUMMARY,
        "cohort_breakdown": COHORT_DEMOGRAPHIC_PROPORTIONS,
        "demographics": PERSON_DEMOGRAPHICS,
        "summarize_demographics": AGE_SUMMARY,
        "demographic_breakdown": DEMOGRAPHIC_PROPORTIONS,
        "encounters": DECODED_VISITS,
        "death_dedup": EARLIEST_DEATH_PER_PERSON,
        "implausible_births": IMPLAUSIBLE_BIRTH_REASONS,
        "concept_prevalence": RECORDS_AND_PERSONS_PER_CONCEPT,
        "source_concept_prevalence": RECORDS_AND_PERSONS_PER_SOURCE_CONCEPT,
        "concept_hierarchy_rollup": PERSONS_AND_RECORDS_PER_ANCESTOR,
        "top_concepts_per_domain": TOP_TEN_CONCEPTS_PER_DOMAIN,
        "person_record_span": FIRST_AND_LAST_SEEN_PER_PERSON,
        "visits_by_type_year": VISITS_PER_TYPE_AND_YEAR,
        "measurement_value_stats": LAB_VALUE_DISTRIBUTION,
        "drug_class_users": PERSONS_PER_DRUG_CLASS,
        "vocabulary_mapping_coverage": STANDARD_MAPPING_COVERAGE,
        "relationship_validity_profile": RELATIONSHIP_VALIDITY_COUNTS,
        "concept_depth": DEPTH_PER_CONCEPT,
        "ancestor_closure_rebuild": REBUILT_ANCESTOR_CLOSURE,
        "ancestor_closure_check": CLOSURE_DIFFERENCES,
        "load_cdm": ROWS_PER_REQUIRED_TABLE,
        "validate_cdm": KEY_AND_REPEAT_COUNTS,
        "orphan_person_records": ROWS_WITHOUT_PERSON,
        "records_after_death": RECORDS_DATED_AFTER_DEATH,
        "visit_date_inversions": VISITS_ENDING_BEFORE_START,
        "duplicate_record_ids": REPEATED_RECORD_IDS,
        "unmapped_source_values": UNMAPPED_SOURCE_VALUES,
        "invalid_concept_references": RECORDS_WITH_INVALID_CONCEPT,
        "cross_domain_records": RECORDS_OUTSIDE_CONCEPT_DOMAIN,
        "dangling_visit_references": DANGLING_VISIT_REFERENCE_COUNTS,
        "streaming_concept_counts": RECORDS_AND_PERSONS_PER_LAB,
        "streaming_first_diagnosis": FIRST_START_PER_PERSON_AND_CONDITION,
        "cohort_extract_job": COHORT_ROWS_PER_DATASET,
        "observations": DECODED_OBSERVATIONS,
        "conditions": DECODED_CONDITIONS,
        "procedures": DECODED_PROCEDURES,
        "medications": DECODED_DRUG_EXPOSURES,
        "measurements": DECODED_MEASUREMENTS,
        "devices": DECODED_DEVICES,
        "cohort_search_job": PERSONS_INCLUDED_NOT_EXCLUDED,
        "streaming_cohort_membership": PERSONS_WITH_ANY_MAPPED_CRITERION,
        "streaming_cohort_exclusion": PERSONS_INCLUDED_NOT_EXCLUDED,
        "cohort_library": PERSONS_PER_COHORT_OF_A_LIBRARY,
        "find_patients_in_sequence": PERSONS_WITH_ONE_EVENT_AFTER_ANOTHER,
        "hospital_readmissions": HOSPITAL_STAYS_AND_RETURNS,
        "incidence_rates": NEW_CASES_PER_PERSON_YEARS,
        "drug_condition_signals": CONDITIONS_BEGINNING_AROUND_DRUGS,
        "recover_source_concepts": CONCEPTS_BEHIND_RECORDED_TEXTS,
        "closure_update": ANCESTOR_PAIRS_CHANGED_BETWEEN_RELEASES,
        "patient_timeline": EVENTS_OF_EACH_PERSON_IN_ORDER,
    }
