"""Column functions: text normalisation, accent folding and JSON validation."""

from pyspark import cloudpickle

from vitalake.functions import automaton, spanish, worker

# Ship the task-side helpers by value, so Python workers need not have the
# package installed.
for helpers in (automaton, spanish, worker):
    cloudpickle.register_pickle_by_value(helpers)
