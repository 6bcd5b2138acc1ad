"""The shared ``riskframe`` logger, which jobs use to log row counts and decisions at INFO level."""

import logging

log = logging.getLogger("riskframe")
