"""stagecraft: Spark jobs that turn messy landing-folder files into clean staging tables.

Subpackages:
  functions  scalar Column functions (text cleaning, typed casts)
  operators  DataFrame operators (row stitching, whole-row merge, graph, similarity)
  sources    readers and writers (landing folder, CSV/text scans, staging tables)
  plans      end-to-end jobs per input kind plus the analytics built on them
  streaming  Structured Streaming versions of the loads and monitors
"""

__version__ = "0.1.0"
