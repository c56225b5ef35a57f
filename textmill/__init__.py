"""textmill: batch and streaming jobs for messy text data, as PySpark DataFrame plans.

Lines (``file, line_no, line``) come from line tables or raw text files
(:mod:`textmill.sources`); column expressions (:mod:`textmill.functions`)
trim, split, parse and render them; operators (:mod:`textmill.operators`)
validate, filter, aggregate and summarise; the jobs (:mod:`textmill.plans`)
compose them per kind of input, and :mod:`textmill.streaming` keeps their
results current as files arrive.  :mod:`textmill.sinks` and
:mod:`textmill.reports` write sorted ``key TAB value`` text.
"""
