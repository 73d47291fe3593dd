from adledger.cli import main

raise SystemExit(main())
