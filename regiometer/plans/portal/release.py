"""Publish all thirteen indicators as a single release."""

import hashlib
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from regiometer import __version__
from regiometer.operators.quality import InputError, summarize_indicator_shapes
from regiometer.plans.construction import indicators as construction
from regiometer.plans.forms import indicators as forms
from regiometer.plans.liveability import indicators as liveability
from regiometer.plans.liveability.scores import PUBLISHED_MEASURES
from regiometer.plans.population import indicators as population
from regiometer.plans.satisfaction import indicators as satisfaction
from regiometer.plans.shortage import indicators as shortage
from regiometer.session import run_in_parallel
from regiometer.sources.files import fingerprint_files
from regiometer.storage.publication import Release
from regiometer.storage.workspace import materialize, resolve_output_folder


@dataclass(frozen=True)
class IndicatorJob:
    """An indicator computation, its accepted `parameters`, and how to split it into datasets."""

    codes: Collection[str]
    compute: Callable[..., DataFrame]
    datasets: Callable[[DataFrame], dict[str, DataFrame]]
    parameters: Collection[str] = ()

    def plan(
        self, spark: SparkSession, input_dir: str, run_params: Mapping[str, object]
    ) -> DataFrame:
        job_params = {
            name: value for name, value in run_params.items() if name in self.parameters
        }
        return self.compute(spark, input_dir, **job_params)


INDICATOR_JOBS = (
    IndicatorJob(
        codes=PUBLISHED_MEASURES.values(),
        compute=liveability.regional_liveability,
        datasets=liveability.liveability_datasets,
        parameters=["years"],
    ),
    IndicatorJob(
        codes=["MO_11b"],
        compute=satisfaction.provincial_satisfaction,
        datasets=satisfaction.satisfaction_datasets,
        parameters=["topic"],
    ),
    IndicatorJob(
        codes=["MO_11a"],
        compute=shortage.regional_shortage,
        datasets=shortage.shortage_datasets,
    ),
    IndicatorJob(
        codes=["MO_12d"],
        compute=population.regional_area_per_resident,
        datasets=population.area_per_resident_datasets,
        parameters=["table_code"],
    ),
    IndicatorJob(
        codes=construction.CODES.values(),
        compute=construction.regional_construction,
        datasets=construction.construction_datasets,
        parameters=["first_year"],
    ),
    IndicatorJob(
        codes=forms.PUBLISHED_CODES,
        compute=forms.provincial_form_values,
        datasets=forms.form_datasets,
    ),
)


def publish_all_indicators(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
    only: Collection[str] = (),
    jobs: Sequence[IndicatorJob] = INDICATOR_JOBS,
    **parameters: object,
) -> DataFrame:
    """Run the six indicator jobs, publish their datasets as one release, and report each shape.

    The release is committed only if every job succeeds. Its default name is derived from a
    fingerprint of the input files, so a rerun after a failure writes only the missing datasets,
    while changed input starts a new release. A rerun after a successful run recomputes everything.
    Shapes are computed from the published files.

    `only` restricts the release to the given indicators and leaves the others unchanged.
    `parameters`, such as `years` or `topic`, are forwarded to the jobs that accept them.
    """
    codes = {code for job in jobs for code in job.codes}
    supported_params = {parameter for job in jobs for parameter in job.parameters}
    if unknown := (set(only) - codes) | (set(parameters) - supported_params):
        raise InputError(f"no indicator job knows {', '.join(sorted(unknown))}")
    name = name or build_release_name(spark, input_dir, only=sorted(only), **parameters)
    release = Release(spark, resolve_output_folder(spark, output_dir), name)
    missing_codes = set(only or codes) - release.finished()
    pending_jobs = [job for job in jobs if missing_codes.intersection(job.codes)]

    def stage_datasets(job: IndicatorJob, result: DataFrame) -> None:
        datasets = job.datasets(materialize(result) if len(job.codes) > 1 else result)
        release.stage(
            {code: table for code, table in datasets.items() if code in missing_codes}
        )

    # Building the plans validates the columns of every input before anything is written.
    plan_builders = [
        partial(job.plan, spark, input_dir, parameters) for job in pending_jobs
    ]
    results = run_in_parallel(spark, plan_builders)
    run_in_parallel(
        spark,
        [
            partial(stage_datasets, job, result)
            for job, result in zip(pending_jobs, results)
        ],
    )
    released_codes = sorted(release.finished())
    publication = release.commit()
    return summarize_indicator_shapes(
        {code: publication.read(code) for code in released_codes}
    )


def build_release_name(
    spark: SparkSession, input_dir: str, **parameters: object
) -> str:
    """Hash input file sizes and timestamps, parameters and package version into a release name."""
    hash_inputs = [
        fingerprint_files(spark, input_dir),
        __version__,
        *sorted(parameters.items()),
    ]
    return f"release-{hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]}"
