"""A saveable text-cleaning pipeline stage.

Storing the cleaning profile inside the model means a loaded model cleans raw
text exactly as it was cleaned for training; the scoring job no longer has to
know which profile the model expects. The stage is plain DataFrame code (the
profile's ``regexp_replace`` chain), so it runs in the JVM like the other stages.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.text import PROFILES, clean


class TextCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                  DefaultParamsWritable):
    """Cleans ``inputCol`` with a named profile into ``outputCol``; null becomes ''."""

    profile = Param(Params._dummy(), "profile",
                    f"cleaning profile, one of {', '.join(PROFILES)}",
                    typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = "clean_text",
                 profile: str = "forum"):
        super().__init__()
        self._setDefault(profile="forum", inputCol="text", outputCol="clean_text")
        self.setParams(**self._input_kwargs)

    @keyword_only
    def setParams(self, inputCol: str = "text", outputCol: str = "clean_text",
                  profile: str = "forum") -> "TextCleaner":
        if profile not in PROFILES:
            raise ValueError(f"unknown cleaning profile {profile!r}")
        return self._set(**self._input_kwargs)

    def getProfile(self) -> str:
        return self.getOrDefault(self.profile)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cleaned = F.coalesce(clean(F.col(self.getInputCol()), self.getProfile()), F.lit(""))
        return dataset.withColumn(self.getOutputCol(), cleaned)
