"""Preprocessing stages: type alignment, cleaning and learner input assembly.

Their state lives in JSON-safe Params, so a fitted pipeline saves and loads with
``PipelineModel.write()`` / ``PipelineModel.load``.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselab.config import DEFAULT
from lapselab.functions import cleaning
from lapselab.functions.scores import nan_to_null


class _TypesParams(Params):
    exclude = Param(Params._dummy(), "exclude", "columns left untouched", typeConverter=TypeConverters.toListString)
    typesJson = Param(Params._dummy(), "typesJson", "fitted column types, as JSON", typeConverter=TypeConverters.toString)


class AlignTypes(Estimator, _TypesParams, DefaultParamsReadable, DefaultParamsWritable):
    """Records the types of the non-excluded columns; the model casts later data to them."""

    @keyword_only
    def __init__(self, exclude: list[str] | None = None):
        super().__init__()
        self._setDefault(exclude=[], typesJson="{}")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "AlignTypesModel":
        skip = set(self.getOrDefault(self.exclude))
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields if f.name not in skip}
        return AlignTypesModel(exclude=sorted(skip), typesJson=json.dumps(types))


class AlignTypesModel(Model, _TypesParams, DefaultParamsReadable, DefaultParamsWritable):
    """Casts columns to the fitted types: a value that fails becomes NULL, NaN becomes NULL.

    Absent columns are skipped and extra columns pass through unchanged.
    """

    @keyword_only
    def __init__(self, exclude: list[str] | None = None, typesJson: str | None = None):
        super().__init__()
        self._setDefault(exclude=[], typesJson="{}")
        self._set(**self._input_kwargs)

    def types(self) -> dict[str, str]:
        return json.loads(self.getOrDefault(self.typesJson))

    def _transform(self, df: DataFrame) -> DataFrame:
        types = self.types()
        cols = []
        for f in df.schema.fields:
            want = types.get(f.name)
            c = F.col(f.name)
            if want is None:
                cols.append(c)
                continue
            if f.dataType.simpleString() != want:
                c = c.try_cast(want)
            if want in ("double", "float"):
                c = nan_to_null(c)
            cols.append(c.alias(f.name))
        return df.select(*cols)


class _CleanParams(Params):
    district = Param(Params._dummy(), "district", "district column", typeConverter=TypeConverters.toString)
    districtDefault = Param(Params._dummy(), "districtDefault", "fill for a missing district", typeConverter=TypeConverters.toString)
    zeroFillPrefix = Param(Params._dummy(), "zeroFillPrefix", "prefix of zero-filled measures", typeConverter=TypeConverters.toString)
    zeroFillNames = Param(Params._dummy(), "zeroFillNames", "zero-filled measures, when present", typeConverter=TypeConverters.toListString)


class CleanFeatures(Transformer, _CleanParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fixed cleaning rules: district default and normalisation, zero-filled totals."""

    @keyword_only
    def __init__(self, district: str = "district", districtDefault: str = DEFAULT.district_default,
                 zeroFillPrefix: str = DEFAULT.zero_fill_prefix, zeroFillNames: list[str] | None = None):
        super().__init__()
        self._setDefault(district="district", districtDefault=DEFAULT.district_default,
                         zeroFillPrefix=DEFAULT.zero_fill_prefix, zeroFillNames=list(DEFAULT.zero_fill_names))
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cfg = replace(
            DEFAULT,
            district_default=self.getOrDefault(self.districtDefault),
            zero_fill_prefix=self.getOrDefault(self.zeroFillPrefix),
            zero_fill_names=tuple(self.getOrDefault(self.zeroFillNames)),
        )
        return cleaning.clean_wide(df, cfg, self.getOrDefault(self.district))


class _FillParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "numeric inputs", typeConverter=TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "filled outputs", typeConverter=TypeConverters.toListString)
    missingValue = Param(Params._dummy(), "missingValue", "stand-in for a missing value", typeConverter=TypeConverters.toFloat)


class FillMissing(Transformer, _FillParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULL and NaN by a stand-in far below any real value.

    Trees then split missing values apart from every observed value, so missing
    stays distinguishable and the learner never sees NaN.
    """

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, outputCols: list[str] | None = None,
                 missingValue: float = -1.0e12):
        super().__init__()
        self._setDefault(missingValue=-1.0e12)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        ins, outs = self.getOrDefault(self.inputCols), self.getOrDefault(self.outputCols)
        fill = F.lit(self.getOrDefault(self.missingValue))
        mapping = dict(zip(ins, outs))
        existing = [F.col(c) for c in df.columns if c not in outs]
        added = [F.when(F.col(i).isNull() | F.isnan(F.col(i)), fill).otherwise(F.col(i).cast("double")).alias(o)
                 for i, o in mapping.items()]
        return df.select(*existing, *added)
