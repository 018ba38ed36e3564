"""The ``swellcast`` command: run a job and show the first rows of its result."""

import argparse
import logging
from collections.abc import Sequence

from swellcast.cli import streams
from swellcast.cli.arguments import ARGUMENTS
from swellcast.runtime import build_session, single_machine_settings
