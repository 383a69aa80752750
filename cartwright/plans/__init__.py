"""The reports and conversion jobs.

* :mod:`cartwright.plans.reports`  analytic reports over the retail tables (DataFrame in, DataFrame out).
* :mod:`cartwright.plans.exports`  jobs that read a given input format and write a given output format.
* :mod:`cartwright.plans.registry` run any job by name with caller-given inputs and target.
"""
