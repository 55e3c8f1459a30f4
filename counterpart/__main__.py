import sys

from counterpart.cli import main

sys.exit(main())
