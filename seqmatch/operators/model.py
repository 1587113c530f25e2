"""Spark ML stages for panel matching.

``NearestReference().fit(panel)`` learns nothing but the panel: the fitted
:class:`NearestReferenceModel` holds the members' ids and sequences (a
size-checked, broadcast-sized table) and classifies samples on ``transform``,
in batch or on a stream alike, because transforming is a per-row projection.
The model is two composable stages, :class:`PanelScorer` (adds the sorted
score array) and :class:`BestMatch` (reads the winner off it), and it saves
and loads with the standard ML writers.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from seqmatch.operators import matching
from seqmatch.operators.panel import MAX_PANEL_BYTES, MAX_PANEL_MEMBERS, PanelMembers, collect_panel


class _Columns(Params):
    idCol = Param(Params._dummy(), "idCol", "sample id column", TypeConverters.toString)
    sequenceCol = Param(Params._dummy(), "sequenceCol", "sequence column", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(idCol="sample_id", sequenceCol="sequence")


class _Panel(Params):
    refIds = Param(Params._dummy(), "refIds", "panel member ids, sorted", TypeConverters.toListString)
    refSequences = Param(Params._dummy(), "refSequences", "panel member sequences", TypeConverters.toListString)

    def members(self) -> PanelMembers:
        return PanelMembers(tuple(self.getOrDefault(self.refIds)), tuple(self.getOrDefault(self.refSequences)))


class PanelScorer(Transformer, _Columns, _Panel, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``scores``: one score per panel member, best first."""

    @keyword_only
    def __init__(self, *, refIds=None, refSequences=None, idCol="sample_id", sequenceCol="sequence"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return matching.with_panel_scores(dataset, self.members(), seq_col=self.getOrDefault(self.sequenceCol))


class BestMatch(Transformer, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """One row per scored sample: its closest member and that pair's scores."""

    @keyword_only
    def __init__(self, *, idCol="sample_id", sequenceCol="sequence"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return matching.classify(dataset, id_col=self.getOrDefault(self.idCol))


class NearestReferenceModel(Model, _Columns, _Panel, DefaultParamsReadable, DefaultParamsWritable):
    """Classifies samples against the panel it was fitted on."""

    @keyword_only
    def __init__(self, *, refIds=None, refSequences=None, idCol="sample_id", sequenceCol="sequence"):
        super().__init__()
        self._set(**self._input_kwargs)

    def stages(self) -> list[Transformer]:
        cols = {"idCol": self.getOrDefault(self.idCol), "sequenceCol": self.getOrDefault(self.sequenceCol)}
        return [PanelScorer(refIds=list(self.getOrDefault(self.refIds)),
                            refSequences=list(self.getOrDefault(self.refSequences)), **cols),
                BestMatch(**cols)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for stage in self.stages():
            dataset = stage.transform(dataset)
        return dataset


class NearestReference(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Fitting on a panel (``ref_id, sequence``) gives a model holding those members."""

    maxMembers = Param(Params._dummy(), "maxMembers", "largest panel to hold", TypeConverters.toInt)
    maxBytes = Param(Params._dummy(), "maxBytes", "largest panel size in bytes", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, idCol="sample_id", sequenceCol="sequence", maxMembers=MAX_PANEL_MEMBERS,
                 maxBytes=MAX_PANEL_BYTES):
        super().__init__()
        self._setDefault(maxMembers=MAX_PANEL_MEMBERS, maxBytes=MAX_PANEL_BYTES)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> NearestReferenceModel:
        members = collect_panel(dataset, self.getOrDefault(self.maxMembers), self.getOrDefault(self.maxBytes))
        model = NearestReferenceModel(refIds=list(members.ids), refSequences=list(members.sequences),
                                      idCol=self.getOrDefault(self.idCol),
                                      sequenceCol=self.getOrDefault(self.sequenceCol))
        return self._copyValues(model)
