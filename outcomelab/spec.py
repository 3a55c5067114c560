"""Column roles of a survey table.

Operators take a :class:`SurveySpec` instead of hard-coding column names, so
the same code profiles, trains and scores any table with a key, a binary
label, numeric answers and categorical answers.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SurveySpec:
    key: str
    label: str
    positive: str
    negative: str
    write_time: str
    # every value column in stored table order (label included)
    value_columns: tuple[str, ...]
    numeric: tuple[str, ...]
    # categorical predictors in feature-vector order
    categorical: tuple[str, ...]
    # the categorical column that encodes an age band
    age_band: str | None = None
    # the derived representative-age column
    age: str = "age"
    # categorical predictors charted against the label
    charted: tuple[str, ...] = field(default=())

    @property
    def predictors(self) -> tuple[str, ...]:
        return tuple(c for c in self.value_columns if c != self.label)

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.value_columns if c not in self.numeric)

    @property
    def stored_columns(self) -> tuple[str, ...]:
        return (self.key, *self.value_columns, self.write_time)

    @property
    def density_features(self) -> tuple[str, ...]:
        extra = (self.age,) if self.age_band else ()
        return (*self.numeric, *extra)


# The health-survey table: 17 predictors and the heart-disease outcome.
SURVEY = SurveySpec(
    key="id",
    label="heartdisease",
    positive="Yes",
    negative="No",
    write_time="written_at",
    value_columns=(
        "heartdisease", "bmi", "smoking", "alcoholdrinking", "stroke", "physicalhealth",
        "mentalhealth", "diffwalking", "sex", "agecategory", "race", "diabetic",
        "physicalactivity", "genhealth", "sleeptime", "asthma", "kidneydisease", "skincancer",
    ),
    numeric=("bmi", "physicalhealth", "mentalhealth", "sleeptime"),
    categorical=(
        "agecategory", "smoking", "alcoholdrinking", "stroke", "diffwalking", "sex", "race",
        "diabetic", "physicalactivity", "genhealth", "asthma", "kidneydisease", "skincancer",
    ),
    age_band="agecategory",
    charted=(
        "smoking", "alcoholdrinking", "stroke", "diffwalking", "sex", "physicalactivity",
        "genhealth", "asthma", "kidneydisease", "skincancer", "race", "diabetic",
    ),
)
