from paysift.cli import main

main()
