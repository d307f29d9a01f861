import sys

from tastemill.cli import main

sys.exit(main())
