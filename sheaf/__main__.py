import sys

from sheaf.cli import main

sys.exit(main())
