import sys

from lotlake.cli import main

sys.exit(main())
