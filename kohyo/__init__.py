"""kohyo: Spark jobs for yearly public-spending review disclosures.

Start with ``kohyo.jobs``: every job takes ``(spark, batch_folder)`` and returns
a DataFrame.  ``kohyo.sources`` reads cells and workbooks, ``kohyo.functions``
holds the text-cleaning chain and header rules, ``kohyo.operators`` the table
builders and analyses, ``kohyo.plans`` the table writer and
``kohyo.streaming`` the incremental rebuild.
"""
