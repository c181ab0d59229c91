"""scholarspark: publication and patent data work as Spark DataFrame jobs.

The package turns nested citation-index records, academic-graph dumps, open-catalogue
works and patent-office tables into vertex and edge tables, links the corpora by shared
identifiers, cuts consistent sub-corpora, answers multi-hop citation and text-search
questions, and checks its exports for damage.

Layout:

* ``sources``   readers, writers and declared schemas (XML, JSON, Parquet, delimited, JDBC)
* ``functions`` column expressions (cleaning, tagged-list lookups, list rendering, dates)
* ``operators`` table operators: relational, graph, text search and data-quality checks
* ``plans``     the dataset jobs built from those pieces, one module per corpus
* ``streaming`` incremental staging of record dumps that keep arriving

Every operator takes and returns DataFrames; nothing is collected to the driver.
"""

__version__ = "0.1.0"
