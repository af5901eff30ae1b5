"""chatprep: preparation and analysis of question/answer data for chat-model fine-tuning, on Spark.

The package is a set of plain functions over DataFrames:

* ``functions`` - Column expressions (text cleaning, word counts, chat rendering, reply cutting,
  response-only label masks, time formatting). All run inside the JVM.
* ``sources`` - table readers and writers (Parquet, CSV with byte-order mark, JSON Lines, split
  folders, outputs replaced run by run, tables that grow by batches).
* ``operators`` - DataFrame -> DataFrame steps (de-duplication, profiling, box-plot fences and
  clipping, exact seeded splits, tokenizing, packing, training-log analysis, batch generation).
* ``plans`` - whole jobs and named queries that read a folder of tables and compose the above.
* ``streaming`` - the same jobs over Structured Streaming sources with restartable checkpoints.
"""

__version__ = "0.1.0"
