"""Column expressions used by the jobs; all native Spark, no Python UDFs."""

from nodepulse.functions.scalars import *
from nodepulse.functions.time import *
