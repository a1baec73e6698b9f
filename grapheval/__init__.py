"""grapheval: graph analytics and Spark event-log analytics on the DataFrame API.

Two families of jobs live here:

* graph jobs turn edge-list text into edges, vertices, weakly connected
  components, degrees and PageRank scores;
* log jobs turn Spark event logs into per-task, per-stage, per-executor and
  per-run tables, so that runs with different settings can be compared.

Every operator takes DataFrames and returns DataFrames; only the readers in
``grapheval.sources`` and the jobs in ``grapheval.plans.jobs`` touch paths.
"""

__version__ = "0.1.0"
