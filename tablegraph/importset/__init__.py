"""Import sets: folders of CSV files in the layout a graph database's bulk loader expects.

::

    <root>/<dataset>/
        node_<Label>/                      one folder per node label
            *.csv                          data files, without a header line
            headers/<name>.csv             exactly one single-line header file
        rel_<Start>_<TYPE>_<End>/          one folder per relationship type, with the same layout
"""

from tablegraph.importset.dialect import LOSSLESS, SPARK_DEFAULTS
from tablegraph.importset.reader import ImportSet, TableFolder
from tablegraph.importset.writer import ExportedTable, ExportReport, ImportSetWriter

__all__ = [
    "LOSSLESS",
    "SPARK_DEFAULTS",
    "ExportReport",
    "ExportedTable",
    "ImportSet",
    "ImportSetWriter",
    "TableFolder",
]
