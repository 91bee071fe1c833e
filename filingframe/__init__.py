"""filingframe: a PySpark engine for company financial filing data.

Quarterly releases of filing data hold two tables: ``num`` (one reported number
per row) and ``sub`` (one filing per row).  The library keeps whole-company
figures from annual reports, resolves restated numbers to their latest filed
version, classifies companies into industries by code ranges, and builds yearly
industry and company figures, audits and streaming views on top of that.

Every operator is a ``DataFrame -> DataFrame`` function, so jobs compose with
``DataFrame.transform`` and leave planning to Catalyst.
"""

__version__ = "0.1.0"
