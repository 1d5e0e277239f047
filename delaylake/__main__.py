import sys

from delaylake.cli import main

sys.exit(main())
